"""Mix sources according to target weights, where a document can belong to several sources.

1. Group documents into pools, one per source membership pattern.
2. Split the token budget by weight, redistributing any source's shortfall among the others.
3. Allocate pool tokens to those targets with a min-cost flow that minimises repetition, so a shared
   document is credited to the source that needs it most. Connected components of sources are
   solved in parallel. Each flow network has one node per pattern, never per document.
4. Concatenate each pool's documents in a seeded order, repeated for each epoch. The flow assigns
   each source a token range, and each copy is credited to the range containing its midpoint.
   If the last range ends inside a document, smaller subsequent documents fill the gap instead.

Cumulative offsets are computed in slices, so no source or pool has to fit in one task.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from cashtide.llm.components import find_connected_components
from cashtide.llm.frames import unique_column_name
from cashtide.llm.token_flow import solve_min_cost_flow
from cashtide.session import get_shuffle_partitions
from cashtide.sources.workspace import stage

_RESULT_COLUMNS = ("credited", "copies", "taken")
# Maximum number of documents past a pool's cutoff to consider when filling the remaining gap.
_MAX_FILL_CANDIDATES = 1000
_ALLOCATION_SCHEMA = """
    pattern array<string>, pool_size bigint,
    stretches array<struct<source: string, tokens: bigint, stop: bigint>>
"""


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    ``budget`` is the target token count and defaults to the corpus total. ``max_epochs`` caps the
    number of copies of each document.

    The repetition cost increases ``steps_per_epoch`` times per epoch, so interchangeable pools are
    repeated equally to within one step. ``slice_rows`` affects only performance.
    """

    budget: int | None = None
    max_epochs: int = 3
    seed: int = 0
    steps_per_epoch: int = 16
    slice_rows: int = 100_000

    def __post_init__(self) -> None:
        sizes = self.max_epochs, self.steps_per_epoch, self.slice_rows
        if min(sizes) < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "the epochs and sizes must be positive, and the budget not negative"
            )


@dataclass(frozen=True)
class MixResult:
    """Per-document sampling results, with the source targets and token flows behind them.

    ``documents`` holds the input rows with their ``copies``, the tokens ``taken``, and the source
    each copy is ``credited`` to. ``sources`` holds each source's ``weight``, ``source_size`` and
    ``target``. ``flows`` holds the ``tokens`` allocated from each ``pattern`` to each ``source``.
    """

    documents: DataFrame
    sources: DataFrame
    flows: DataFrame

    def repeated(self) -> DataFrame:
        """Return the mixed corpus: one row per copy, with its zero-based ``epoch`` and source."""
        df = self.documents.drop("epoch", "copies", "taken")
        sources_column = unique_column_name(df, "sources")
        df = df.withColumnRenamed("credited", sources_column)
        return df.select(
            "*", posexplode(sources_column).alias("epoch", "credited")
        ).drop(sources_column)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    sources_column: str = "source",
    size_column: str = "size",
) -> MixResult:
    """Choose the number of copies of each document so that every source approximates its target.

    Pass one metadata row per document, with a single source or an array of sources. ``weights`` has
    ``source`` and ``weight`` columns. A source deviates from its allocation by at most the largest
    document of each contributing pool. The allocation falls below the target only when the combined
    demand of overlapping sources exceeds what their documents can supply.

    Null is a valid source, while a null array means no source. Duplicate weights are summed, and
    missing, null, negative or non-finite weights count as 0. Documents with no source, or with a
    null or non-positive size, are never selected. Documents are never split, whatever their length.
    Every row is preserved as its own document, including duplicates and rows with a null id. Hash
    ties are broken by id and size, so the result is deterministic for the same rows and seed,
    regardless of storage layout. Existing result columns are overwritten, and empty input returns
    no rows.
    """
    prepared_df = stage(
        _prepare_documents(
            documents, id_column, sources_column, size_column, settings.seed
        ),
        "points",
    )
    pools = prepared_df.groupBy("pattern").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    pools = stage(pools, "pools")
    n_tokens, n_rows = (
        total or 0 for total in pools.agg(F.sum("size"), F.sum("rows")).first()
    )

    budget = n_tokens if settings.budget is None else settings.budget
    sources = _with_targets(
        _summarize_sources(pools, weights), budget, settings.max_epochs
    )
    allocations = _allocate_pools(pools.where(F.size("pattern") > 0), sources, settings)
    n_slices = max(
        n_rows // settings.slice_rows, get_shuffle_partitions(documents.sparkSession)
    )
    selected_df = _select_documents(
        _with_pool_offsets(prepared_df, n_slices.bit_length()), allocations
    )

    passthrough_columns = [
        col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in _RESULT_COLUMNS
    ]
    flows = allocations.select("pattern", inline("stretches")).drop("stop")
    return MixResult(
        selected_df.select(*passthrough_columns, *_RESULT_COLUMNS), sources, flows
    )


def _prepare_documents(
    documents: DataFrame,
    id_column: str,
    sources_column: str,
    size_column: str,
    seed: int,
) -> DataFrame:
    is_array = isinstance(documents.schema[sources_column].dataType, ArrayType)
    source_array = (
        coalesce(sources_column, array()) if is_array else array(sources_column)
    ).cast("array<string>")
    return documents.select(
        struct("*").alias("row"),
        col(id_column).alias("id"),
        sort_array(array_distinct(source_array)).alias("pattern"),
        greatest(col(size_column).cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), id_column, size_column).alias("draw"),
    )


def _summarize_sources(pools: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the ``weight`` and ``source_size`` of every source that has documents."""
    weight = col("weight").cast("double")
    valid_weights = weights.where((weight > 0) & (weight < inf))
    combined_df = pools.select(explode("pattern").alias("source"), "size").unionByName(
        valid_weights.select(col("source").cast("string"), weight),
        allowMissingColumns=True,
    )
    totals = combined_df.groupBy("source").agg(
        zeroifnull(F.sum("weight")).alias("weight"), F.sum("size").alias("source_size")
    )
    return stage(totals.where("source_size IS NOT NULL"), "sources")


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add a token ``target`` by water-filling: sources below capacity absorb any shortfall."""
    capacity = max_epochs * col("source_size")
    tokens_per_weight = 0.0
    while True:
        is_capped = capacity <= tokens_per_weight * col("weight")
        capped_tokens, uncapped_weight = (
            sources.where("weight > 0")
            .agg(
                F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, col("weight")))
            )
            .first()
        )
        next_tokens_per_weight = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources.withColumn(
                "target", least(tokens_per_weight * col("weight"), capacity)
            )
        tokens_per_weight = next_tokens_per_weight


def _allocate_pools(
    pools: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Split each pool into per-source token ranges (``stretches``) using min-cost flow."""
    pools = pools.select("pattern", "size", get("pattern", 0).alias("source"))
    edges = pools.select(
        xxhash64("source").alias("a"), explode("pattern").alias("other")
    )
    components = find_connected_components(edges.withColumn("b", xxhash64("other")))
    nodes = pools.unionByName(
        sources.select("source", "target"), allowMissingColumns=True
    )
    nodes = nodes.withColumn("node", xxhash64("source")).join(
        components, "node", "left"
    )
    schema = to_arrow_schema(StructType.fromDDL(_ALLOCATION_SCHEMA))

    def solve_network(network: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _solve_allocations(network.to_pylist(), settings), schema
        )

    networks = nodes.withColumn("root", coalesce("root", "node")).groupBy("root")
    return stage(networks.applyInArrow(solve_network, _ALLOCATION_SCHEMA), "tapes")


def _solve_allocations(nodes: list[dict], settings: MixSettings) -> list[dict]:
    pools = (
        (tuple(node["pattern"]), node["size"]) for node in nodes if node["pattern"]
    )
    pool_sizes = dict(sorted(pools, key=repr))
    quotas = {
        node["source"]: round(node["target"]) for node in nodes if not node["pattern"]
    }
    flow = solve_min_cost_flow(
        pool_sizes, quotas, settings.max_epochs, settings.steps_per_epoch
    )
    allocations = []
    for pattern, size in pool_sizes.items():
        tokens_by_source = {
            source: flow[pattern, source]
            for source in pattern
            if (pattern, source) in flow
        }
        token_ranges = list(
            zip(
                tokens_by_source,
                tokens_by_source.values(),
                accumulate(tokens_by_source.values()),
            )
        )
        allocations.append(
            {"pattern": pattern, "pool_size": size, "stretches": token_ranges}
        )
    return allocations


def _with_pool_offsets(prepared_df: DataFrame, slice_bits: int) -> DataFrame:
    """Compute each document's token offset (``start``) and row number (``place``) in its pool.

    Slices are keyed by the leading bits of the ``draw`` hash, so they preserve the seeded order.
    """
    slice_keys = ["pattern", "slice"]
    window_sql = "PARTITION BY pattern ORDER BY slice"
    sliced_df = prepared_df.withColumn("slice", shiftright("draw", 64 - slice_bits))
    slices = sliced_df.groupBy(*slice_keys).agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    prefix_sum_exprs = (
        f"sum({column}) OVER ({window_sql}) - {column} AS {column}_before"
        for column in ("size", "rows")
    )
    slices = stage(slices.selectExpr(*slice_keys, *prefix_sum_exprs), "slices")

    slice_window = Window.partitionBy(*slice_keys).orderBy("draw", "id", "size")
    cumulative_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {
        "through": F.sum("size").over(cumulative_window),
        "place": count("*").over(cumulative_window),
    }
    joined_df = sliced_df.withColumns(running_totals).join(slices, slice_keys)
    offset_exprs = (
        "size_before + through - size AS start",
        "rows_before + place AS place",
    )
    return stage(
        joined_df.selectExpr("row", "pattern", "size", *offset_exprs), "laid-out"
    )


def _select_documents(offsets_df: DataFrame, allocations: DataFrame) -> DataFrame:
    """Select each pool's full ``epochs``, plus the documents that fit the remainder (``rest``)."""
    allocated_tokens_expr = "element_at(stretches, -1).stop"
    epoch_exprs = (
        f"{allocated_tokens_expr} DIV pool_size AS epochs",
        f"{allocated_tokens_expr} % pool_size AS rest",
    )
    allocations = allocations.where("size(stretches) > 0").selectExpr("*", *epoch_exprs)
    allocations = stage(
        allocations.join(
            _select_fill_documents(offsets_df, allocations), "pattern", "left"
        ),
        "tapes",
    )

    has_extra_copy = "start + size <= rest OR array_contains(fillers, start)"
    copies_expr = (
        f"int(if(size > 0 AND epochs >= 0, epochs + if({has_extra_copy}, 1, 0), 0))"
    )
    midpoint_expr = (
        f"least(epoch * pool_size + start + size DIV 2, {allocated_tokens_expr} - 1)"
    )
    source_expr = f"filter(stretches, its -> its.stop > {midpoint_expr})[0].source"
    credited_expr = (
        f"transform(array_repeat(0, copies), (_, epoch) -> {source_expr}) AS credited"
    )
    copies_df = offsets_df.join(allocations, "pattern", "left").selectExpr(
        "*", f"{copies_expr} AS copies"
    )
    return copies_df.selectExpr(
        "row", credited_expr, "copies", "copies * size AS taken"
    )


def _select_fill_documents(offsets_df: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return the offsets of the documents that best fill the gap in each pool's partial epoch.

    Uses either a greedy fill from subsequent documents or the document that spans the cutoff,
    whichever is closer to the gap size.
    """
    boundary_df = offsets_df.join(allocations, "pattern").where(
        "start <= rest AND rest < start + size"
    )
    cutoffs = stage(
        boundary_df.selectExpr("pattern", "rest - start AS gap", "place AS cut"), "cuts"
    )
    candidates_df = (
        offsets_df.join(cutoffs, "pattern")
        .where(f"size > 0 AND place - cut BETWEEN 0 AND {_MAX_FILL_CANDIDATES}")
        .groupBy("pattern", "gap")
        .agg(sort_array(collect_list(struct("start", "size"))).alias("next"))
    )
    greedy_fill_expr = """aggregate(next, struct(gap, CAST(array() AS array<bigint>) AS starts),
        (so_far, one) -> if(one.size > so_far.gap, so_far, struct(
            so_far.gap - one.size AS gap, array_append(so_far.starts, one.start) AS starts)))"""
    best_fill_expr = "if(filled.gap <= next[0].size - gap, filled.starts, array(next[0].start)) AS fillers"
    return candidates_df.withColumn("filled", expr(greedy_fill_expr)).selectExpr(
        "pattern", best_fill_expr
    )
