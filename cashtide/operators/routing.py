"""Route cash-outs to provider segments using the rules in ``segment_rules``.

A rule matches when each of its non-null allowlists contains the cash-out's code, unless both
country and currency equal the rule's excluded pair. Codes are matched exactly, and a null never
matches an allowlist. Rules are independent, so a cash-out can match zero, one or several segments.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    octet_length,
    sort_array,
    struct,
    to_json,
)

from cashtide.functions.columns import sql_literal, with_columns_no_pushdown
from cashtide.operators.rule_index import RULE_LIST_COLUMNS, match_rules_by_index
from cashtide.sources.ledger import FORECAST_COLUMNS
from cashtide.sources.schemas import ROUTING_CODES
from cashtide.sources.workspace import materialize, stage

MAX_INLINE_RULES = 500
MAX_INDEXED_BYTES = 16 << 20
_WORD_BITS = 63

# A partial aggregate expression and the aggregate function that merges its results.
Measure = tuple[Column, Callable[[str], Column]]


class Router:
    """Applies a rule table to any DataFrame that has the five routing code columns.

    Up to ``inline_limit`` rules are inlined as one expression. Larger tables, up to ``index_bytes``
    measured as JSON, are sent to the tasks as an index. Both strategies need one scan and no
    shuffle. Anything larger is joined to the distinct code combinations and never collected.
    All three strategies give the same results and support streams, which are routed per batch.
    """

    ledger_columns = FORECAST_COLUMNS

    def __init__(
        self,
        rules: DataFrame,
        inline_limit: int = MAX_INLINE_RULES,
        index_bytes: int = MAX_INDEXED_BYTES,
    ):
        self.rules = rules
        self._inline_rules = None
        self._indexed_rules = None
        collected_rules = rules.take(inline_limit + 1)
        if len(collected_rules) <= inline_limit:
            self._inline_rules = collected_rules
        elif (
            rules.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
            <= index_bytes
        ):
            self._indexed_rules = rules.toArrow()

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], **measures: Measure
    ) -> DataFrame:
        """Route the rows and aggregate ``measures`` by ``keys``, which include ``segment``.

        The input is scanned once and only partial aggregates are shuffled. With too many rules to
        inline, rows are pre-aggregated by code combination before routing.
        """
        agg_exprs = [
            partial_agg.alias(name) for name, (partial_agg, _) in measures.items()
        ]
        if self._inline_rules is None:
            grain = dict.fromkeys(
                key for key in (*ROUTING_CODES, *keys) if key != "segment"
            )
            df = self.pinned(df.groupBy(*grain).agg(*agg_exprs))
            agg_exprs = [
                merge(name).alias(name) for name, (_, merge) in measures.items()
            ]
        return self.route(df).groupBy(*keys).agg(*agg_exprs)

    def pinned(self, totals: DataFrame) -> DataFrame:
        """Materialize ``totals`` if routing uses the join strategy, which reads them twice."""
        uses_join = self._inline_rules is None and self._indexed_rules is None
        return materialize(totals) if uses_join else totals

    def route(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and matching ``segment``."""
        if self._inline_rules is None:
            segmented = self.with_segments(df)
            return segmented.withColumn("segment", explode("segments")).drop("segments")
        evaluated, candidates, is_match = self._test_inline(df, "segment")
        # Filter after the explode, not in a lambda before it, to stay in whole-stage codegen.
        matches = evaluated.selectExpr(
            "*", f"explode({candidates}) AS _candidate"
        ).filter(is_match)
        return matches.select(*df.columns, col("_candidate.label").alias("segment"))

    def with_segments(self, df: DataFrame) -> DataFrame:
        """Add ``segments``: the row's matching segments, in ascending order."""
        return self._with_matches(df, "segment", "segments")

    def with_rule_ids(self, df: DataFrame) -> DataFrame:
        """Add ``rule_ids``: the rules that match the row, in ascending order."""
        return self._with_matches(df, "rule_id", "rule_ids")

    def _with_matches(
        self, df: DataFrame, label_col: str, output_col: str
    ) -> DataFrame:
        if self._indexed_rules is not None:
            return df.withColumn(
                output_col, match_rules_by_index(self._indexed_rules, label_col)
            )
        if self._inline_rules is None:
            return _join_matches(df, self.rules, label_col, output_col)
        evaluated, candidates, is_match = self._test_inline(df, label_col)
        labels = expr(f"filter({candidates}, _candidate -> {is_match}).label")
        return with_columns_no_pushdown(evaluated, **{output_col: labels}).select(
            *df.columns, output_col
        )

    def _test_inline(self, df: DataFrame, label_col: str) -> tuple[DataFrame, str, str]:
        """Add bitmask columns with one bit set for each rule that matches the row.

        Also returns SQL for the sorted array of distinct ``label_col`` values, each with the
        bitmasks of its rules, and a SQL predicate for whether such a ``_candidate`` matches.
        """
        rules = self._inline_rules
        chunks = {
            f"_rules_from_{offset}": rules[offset : offset + _WORD_BITS]
            for offset in range(0, len(rules) or 1, _WORD_BITS)
        }
        label_masks = [
            _build_bitmasks_by_value([rule[label_col]] for rule in chunk)
            for chunk in chunks.values()
        ]
        candidates = ", ".join(
            f"({sql_literal(value)}, {', '.join(sql_literal(masks[value]) for masks in label_masks)})"
            for value in sorted({rule[label_col] for rule in rules})
        )
        fields = [
            f"label {dict(self.rules.dtypes)[label_col]}",
            *(f"{name} bigint" for name in chunks),
        ]
        mask_exprs = (
            f"{_rule_match_bitmask_sql(chunk)} AS {name}"
            for name, chunk in chunks.items()
        )
        return (
            df.selectExpr("*", *mask_exprs),
            f"CAST(array({candidates}) AS array<struct<{', '.join(fields)}>>)",
            " OR ".join(f"{name} & _candidate.{name} != 0" for name in chunks),
        )


def _rule_match_bitmask_sql(rules: list[Row]) -> str:
    """Build SQL for a bigint bitmask with bit i set if rule i matches the row.

    Looks up the bitmask of rules that allow each of the five codes and ANDs them together. A chain
    of comparisons per rule would generate a method that the JVM is very slow to compile.
    """
    allow_masks = [
        _code_bitmask_sql(code_col, [rule[list_col] for rule in rules])
        for list_col, code_col in RULE_LIST_COLUMNS.items()
    ]
    country_mask = _code_bitmask_sql(
        "des_dest_ent_country", [[rule.except_country] for rule in rules]
    )
    currency_mask = _code_bitmask_sql(
        "cod_dest_acc_currency", [[rule.except_currency] for rule in rules]
    )
    return f"{' & '.join(allow_masks)} & ~({country_mask} & {currency_mask})"


def _code_bitmask_sql(code_col: str, value_lists: list[list | None]) -> str:
    """Build SQL for a bitmask with bit i set if list i is None or contains the row's code."""
    wildcard_mask = sum(
        1 << i for i, values in enumerate(value_lists) if values is None
    )
    entries = [
        f"{sql_literal(value)}, {mask}L"
        for value, mask in _build_bitmasks_by_value(value_lists).items()
    ]
    if not entries:
        return f"{wildcard_mask}L"
    return f"({wildcard_mask}L | coalesce(try_element_at(map({', '.join(entries)}), {code_col}), 0L))"


def _build_bitmasks_by_value(value_lists: Iterable[list | None]) -> dict:
    masks = defaultdict(int)
    for i, values in enumerate(value_lists):
        for value in values or ():
            if value is not None:
                masks[value] |= 1 << i
    return masks


def _join_matches(
    df: DataFrame, rules: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the matching rules' sorted ``label_col`` values, without a collect.

    Each rule is keyed by the values of its first non-null allowlist, so a code combination joins
    only to rules keyed by one of its codes and to wildcard rules with no allowlist. The matches are
    staged so that Spark can broadcast them if they are small, or else split skewed partitions.
    """
    wildcard_key = "struct('' AS list, '' AS value)"
    rule_keys = ", ".join(
        f"transform({list_col}, value -> struct('{list_col}' AS list, value AS value))"
        for list_col in RULE_LIST_COLUMNS
    )
    lookup_keys = ", ".join(
        f"struct('{list_col}' AS list, _codes.{code_col} AS value)"
        for list_col, code_col in RULE_LIST_COLUMNS.items()
    )
    is_allowed = " AND ".join(
        f"({list_col} IS NULL OR array_contains({list_col}, _codes.{code_col}))"
        for list_col, code_col in RULE_LIST_COLUMNS.items()
    )
    is_excluded = """(_codes.des_dest_ent_country = except_country
        AND _codes.cod_dest_acc_currency = except_currency)"""

    keyed_rows = df.withColumn("_codes", struct(*ROUTING_CODES))
    keyed_rules = rules.selectExpr(
        "*", f"explode(coalesce({rule_keys}, array({wildcard_key}))) AS entry"
    )
    matches = (
        keyed_rows.select("_codes")
        .distinct()
        .selectExpr("_codes", f"explode(array({lookup_keys}, {wildcard_key})) AS entry")
        .join(keyed_rules, "entry")
        .filter(f"{is_allowed} AND {is_excluded} IS NOT TRUE")
        .groupBy("_codes")
        .agg(sort_array(collect_set(label_col)).alias(output_col))
    )
    joined = keyed_rows.join(stage(matches, "rule-matches"), "_codes", "left").drop(
        "_codes"
    )
    return joined.withColumn(output_col, coalesce(output_col, array()))
