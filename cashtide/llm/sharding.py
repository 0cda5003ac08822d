"""K-d tree partitioning into size-balanced shards, each covering one region of the metadata space.

The tree is built one level at a time. Each node is split on its widest dimension at the exact
byte-weighted median, computed over even partitions of the sorted rows, so no node, source or shard
has to fit in a single task. Everything runs in the JVM and reads only metadata. Each level is
materialized: Spark broadcasts levels with few nodes, and levels with many nodes have no hot keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from cashtide.operators.ordering import value_at_rank, with_row_index
from cashtide.sources.workspace import stage

# A node covers ``leaves`` consecutive shards, starting at ``shard``.
_NODE_KEYS = ["shard", "leaves"]
_SPLIT_SCHEMA = (
    "shard int, leaves int, bytes bigint, dimension string, number double, label string"
)


@dataclass(frozen=True)
class ShardingResult:
    """The input ``rows`` with ``shard`` and ``slot`` added, and the internal nodes as ``splits``.

    Each split records its first ``shard``, its ``leaves`` and ``bytes``, the split ``dimension``,
    and the median as a ``number`` or a ``label``. Rows at the median may fall on either side.
    """

    rows: DataFrame
    splits: DataFrame


def assign_kd_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    size_column: str,
    target_bytes: int | None = None,
    shards: int | None = None,
    group_column: str | None = None,
) -> ShardingResult:
    """Partition rows into shards of about ``target_bytes``, or into a fixed number of ``shards``.

    Pass one metadata row per document, without the text. Nodes with an odd number of leaves are
    split proportionally. A dimension's width is its range if numeric and its cardinality otherwise,
    both relative to the whole table; ties go to the first dimension listed. ``slot`` is the
    zero-based row index within a shard, ordered by the input columns.

    Rows with the same ``group_column`` value are colocated at the group's minimum coordinates,
    regardless of group size. Without that column, duplicates are split like any other rows.

    Nulls sort first in a dimension and are never grouped. Sizes that are null or below 1 count
    as 1. Ties at a median, including duplicate rows, are broken by hash, so a hot value is spread
    across shards. A row or group larger than a shard is never split and may leave other shards
    empty. Existing ``shard`` and ``slot`` columns are replaced. Empty input returns no rows.
    """
    if not dimensions or (target_bytes is None) == (shards is None):
        raise ValueError(
            "give at least one dimension, and either target_bytes or shards"
        )
    is_numeric = [
        isinstance(df.schema[name].dataType, NumericType) for name in dimensions
    ]
    points = stage(
        _build_points(df, dimensions, is_numeric, size_column, group_column), "points"
    )
    total_bytes, *global_widths = points.agg(
        coalesce(F.sum("size"), lit(0)), *_dimension_widths(is_numeric)
    ).first()
    if shards is None:
        shards = max(1, -(-total_bytes // target_bytes))
    if shards < 1:
        raise ValueError("at least one shard is needed")
    if group_column:
        points = _colocate_groups(points)

    points = points.withColumns({"shard": lit(0), "leaves": lit(shards)})
    splits = [
        df.select(inline(array().cast(f"array<struct<{_SPLIT_SCHEMA}>>"))).limit(0)
    ]
    for _ in range((shards - 1).bit_length()):
        points = stage(points, "points")
        medians = stage(_compute_medians(points, is_numeric, global_widths), "medians")
        points = _assign_child_nodes(points, medians, is_numeric)
        dimension = get(lit(list(dimensions)), "axis")
        splits.append(
            medians.select(
                *_NODE_KEYS, "total", dimension, "median.number", "median.label"
            )
        )

    sort_columns = ["row", "member"]
    assigned = with_row_index(
        points.select("shard", *sort_columns), ["shard"], sort_columns, "slot"
    )
    input_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    assigned = assigned.select(
        *(col("row")[name].alias(name) for name in input_columns), "shard", "slot"
    )
    return ShardingResult(assigned, reduce(DataFrame.union, splits))


def _build_points(
    df: DataFrame,
    dimensions: Sequence[str],
    is_numeric: list[bool],
    size_column: str,
    group_column: str | None,
) -> DataFrame:
    """Convert rows to points. ``serial`` only distinguishes duplicates, so any order is fine."""
    coordinates = [
        col(name).cast("double" if is_numeric[axis] else "string").alias(f"d{axis}")
        for axis, name in enumerate(dimensions)
    ]
    row_hash = xxhash64("*")
    group_hash = (
        when(isnotnull(group_column), xxhash64(group_column))
        if group_column
        else lit(None).cast("long")
    )
    return df.select(
        struct("*").alias("row"),
        greatest(col(size_column).cast("long"), lit(1)).alias("size"),
        struct(*coordinates).alias("place"),
        group_hash.alias("group"),
        struct(
            row_hash.alias("own"), monotonically_increasing_id().alias("serial")
        ).alias("member"),
    )


def _colocate_groups(points: DataFrame) -> DataFrame:
    """Give all rows in a group the same coordinates, so that no split can separate them."""
    grouped = points.filter("group IS NOT NULL").groupBy("group")
    group_coordinates = grouped.agg(
        F.min("place").alias("home"), count("*").alias("rows")
    ).filter("rows > 1")
    joined = points.join(stage(group_coordinates, "groups"), "group", "left")
    return joined.withColumn("place", coalesce("home", "place")).select(points.columns)


def _dimension_widths(is_numeric: list[bool]) -> list[Column]:
    widths = []
    for axis, axis_is_numeric in enumerate(is_numeric):
        value = col(f"place.d{axis}")
        if axis_is_numeric:
            finite = when(F.abs(value) < float("inf"), value)
            widths.append(F.max(finite) - F.min(finite))
        else:
            widths.append(greatest(approx_count_distinct(value) - 1, lit(0)))
    return widths


def _sort_key(is_numeric: list[bool]) -> Column:
    """Build a sort key from the point's coordinate on its node's ``axis`` and hash tie-breakers."""

    def get_axis_value(numeric: bool, data_type: str) -> Column:
        values = [
            (
                col(f"place.d{axis}")
                if axis_is_numeric == numeric
                else lit(None).cast(data_type)
            )
            for axis, axis_is_numeric in enumerate(is_numeric)
        ]
        return get(array(*values), "axis")

    number = get_axis_value(True, "double")
    label = get_axis_value(False, "string")
    tie_breaker = coalesce("group", "member.own").alias("tie")
    row_id = when(isnull("group"), col("member.serial")).alias("serial")
    return struct(number.alias("number"), label.alias("label"), tie_breaker, row_id)


def _compute_medians(
    points: DataFrame, is_numeric: list[bool], global_widths: list
) -> DataFrame:
    """Compute each node's split ``axis``, ``median`` key and whether points at that key go left."""
    relative_widths = [
        coalesce(width / (global_width or 1), lit(0.0))
        for width, global_width in zip(_dimension_widths(is_numeric), global_widths)
    ]
    nodes = (
        points.filter("leaves > 1")
        .groupBy(*_NODE_KEYS)
        .agg(array(*relative_widths).alias("shares"))
    )
    widest_axis = expr("CAST(array_position(shares, array_max(shares)) - 1 AS int)")
    keyed = points.join(
        stage(nodes.select(*_NODE_KEYS, widest_axis.alias("axis")), "axes"), _NODE_KEYS
    )
    keyed = keyed.withColumn("median", _sort_key(is_numeric))
    target_left_bytes = col("total") * (shiftright("leaves", 1) / col("leaves"))
    medians = value_at_rank(
        keyed, [*_NODE_KEYS, "axis"], "median", col("size"), ceil(target_left_bytes)
    )
    goes_left = col("through") - target_left_bytes <= target_left_bytes - col("below")
    return medians.select(
        *_NODE_KEYS, "axis", "total", "median", goes_left.alias("goes_left")
    )


def _assign_child_nodes(
    points: DataFrame, medians: DataFrame, is_numeric: list[bool]
) -> DataFrame:
    """Assign each point to a child node. Leaves have no median, so their points are unchanged."""
    key = _sort_key(is_numeric)
    median = col("median")
    is_left = when(col("goes_left"), key <= median).otherwise(key < median)
    leaves = col("leaves")
    left_leaves = shiftright("leaves", 1)
    child_columns = {
        "shard": col("shard") + when(~is_left, left_leaves).otherwise(0),
        "leaves": when(is_left, left_leaves)
        .when(~is_left, leaves - left_leaves)
        .otherwise(leaves),
    }
    joined = points.join(medians, _NODE_KEYS, "left")
    return joined.withColumns(child_columns).select(points.columns)
