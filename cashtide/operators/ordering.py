"""Window operations for groups that may be too large for a single task.

A standard window shuffles an entire group to one task. These functions range-partition the rows
into evenly sized slices, apply the window within each slice, and combine the results using only
one summary row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from cashtide.sources.workspace import materialize

# Maximum number of rows scanned for one cutoff's percentile. Each cutoff also needs a count per
# slice of this size, so a year of daily cutoffs produces about as many counts as there are rows.
MAX_SEARCH_SLICE_ROWS = 256


def _assign_range_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Range-partition the rows and add a ``_slice`` ID.

    A slice is a whole partition, or up to ``max_rows`` consecutive rows of one. Range boundaries
    are sampled, so the result is materialized to keep them stable when the rows are reused.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    slice_id = spark_partition_id()
    if max_rows:
        partitioned = partitioned.sortWithinPartitions(*keys, *order_by)
        slice_id = expr(f"monotonically_increasing_id() DIV {max_rows}")
    return materialize(partitioned.withColumn("_slice", slice_id))


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the group's last non-null ``value_col`` before the current row.

    Keys must be non-null.
    """
    sliced = _assign_range_slices(df, keys, order_by)
    slice_keys = [*keys, "_slice"]

    def get_previous_non_null(col_name: str, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(col_name, ignorenulls=True).over(preceding_window)

    last_non_null = max_by(value_col, when(isnotnull(value_col), struct(*order_by)))
    last_per_slice = sliced.groupBy(*slice_keys).agg(last_non_null.alias("_last"))
    previous_slice_values = last_per_slice.select(
        *slice_keys,
        get_previous_non_null(
            "_last", Window.partitionBy(*keys).orderBy("_slice")
        ).alias(output_col),
    )
    previous_in_slice = get_previous_non_null(
        value_col, Window.partitionBy(*slice_keys).orderBy(*order_by)
    )
    return (
        sliced.join(previous_slice_values, slice_keys)
        .withColumn(output_col, coalesce(previous_in_slice, output_col))
        .drop("_slice")
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with a consecutive, zero-based row index per group. Keys must be non-null."""
    sliced = _assign_range_slices(df, keys, order_by)
    slice_keys = [*keys, "_slice"]
    slice_offsets = _compute_slice_totals(sliced, keys, lit(1)).select(
        *slice_keys, col("_before").alias(output_col)
    )
    index_in_slice = (
        row_number().over(Window.partitionBy(*slice_keys).orderBy(*order_by)) - 1
    )
    return (
        sliced.join(slice_offsets, slice_keys)
        .withColumn(output_col, col(output_col) + index_in_slice)
        .drop("_slice")
    )


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Return each group's exact nearest-rank percentile and its value count, ``n_values``.

    The percentile is the smallest value with at least ``percent`` percent of the values at or below
    it. Null values are ignored. Keys must be non-null.
    """
    non_null_rows = df.filter(isnotnull(value_col))
    percentiles = value_at_rank(
        non_null_rows, keys, value_col, lit(1), _percentile_to_rank(percent)
    )
    return percentiles.select(*keys, col("total").alias("n_values"), value_col)


def percentile_before_cutoffs(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int, cutoffs: DataFrame
) -> DataFrame:
    """Compute the ``exact_percentile`` of rows with ``ds < cutoff`` for each group and ``cutoff``.

    The rows are sorted once for all cutoffs. Cumulative counts identify the slice containing each
    cutoff's percentile, and only that slice is scanned. The join replicates a slice's rows for each
    matching cutoff, so slice size is capped regardless of group size.
    """
    non_null_rows = df.filter(isnotnull(value_col) & isnotnull("ds"))
    counts = non_null_rows.groupBy(*keys, value_col, "ds").agg(count("*").alias("_n"))
    sliced = _assign_range_slices(
        counts, keys, [value_col, "ds"], MAX_SEARCH_SLICE_ROWS
    )
    weights_before_cutoffs = _sum_weights_before_cutoffs(sliced, keys, cutoffs)
    target_slices = _find_slices_containing_rank(
        weights_before_cutoffs, [*keys, "cutoff"], _percentile_to_rank(percent)
    )
    candidates = sliced.join(target_slices, [*keys, "_slice"]).filter("ds < cutoff")
    return _select_row_at_rank(candidates, [*keys, "cutoff"], [value_col, "ds"]).select(
        *keys, "cutoff", value_col
    )


def value_at_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column, rank: Column
) -> DataFrame:
    """Return the value at which each group's cumulative weight reaches ``rank``.

    ``rank`` may reference the keys and the group's ``total`` weight. The result includes that total
    and the cumulative weight excluding (``below``) and including (``through``) the selected value.
    Weights must be positive integers and keys must be non-null.
    """
    weights = df.groupBy(*keys, value_col).agg(F.sum(weight).alias("_n"))
    sliced = _assign_range_slices(weights, keys, [value_col])
    candidates = sliced.join(
        _find_slices_containing_rank(sliced, keys, rank), [*keys, "_slice"]
    )
    return _select_row_at_rank(candidates, keys, [value_col]).select(
        *keys, "total", value_col, "below", "through"
    )


def _percentile_to_rank(percent: int) -> Column:
    return expr(f"(total * {percent} + 99) DIV 100")


def _sum_weights_before_cutoffs(
    sliced: DataFrame, keys: Sequence[str], cutoffs: DataFrame
) -> DataFrame:
    """Sum the weights ``_n`` of rows with ``ds < cutoff``, if any, per slice and ``cutoff``.

    Cutoffs are interleaved with the slice's rows by date, so one running sum covers all of them.
    A cutoff has a null weight, which sorts it before the rows with the same date.
    """
    slice_keys = [*keys, "_slice"]
    slice_cutoffs = sliced.select(slice_keys).distinct().join(cutoffs, list(keys))
    timeline = sliced.select(*slice_keys, "ds", "_n").unionByName(
        slice_cutoffs.select(*slice_keys, col("cutoff").alias("ds")),
        allowMissingColumns=True,
    )
    date_window = Window.partitionBy(*slice_keys).orderBy("ds", asc_nulls_first("_n"))
    running_totals = timeline.withColumn("_earlier", F.sum("_n").over(date_window))
    cutoff_totals = running_totals.filter("_n IS NULL AND _earlier IS NOT NULL")
    return cutoff_totals.select(
        *slice_keys, col("ds").alias("cutoff"), col("_earlier").alias("_n")
    )


def _find_slices_containing_rank(
    sliced: DataFrame, keys: Sequence[str], rank: Column
) -> DataFrame:
    totals = _compute_slice_totals(sliced, keys, col("_n"))
    return totals.withColumn("_rank", rank).filter(
        "_rank - _before BETWEEN 1 AND _size"
    )


def _select_row_at_rank(
    candidates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Select the row in each group's target slice where the cumulative weight reaches the rank."""
    cumulative_weight = F.sum("_n").over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    return (
        candidates.withColumn("through", col("_before") + cumulative_weight)
        .withColumn("below", col("through") - col("_n"))
        .filter("_rank > below AND _rank <= through")
    )


def _compute_slice_totals(
    sliced: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    slice_sizes = sliced.groupBy(*keys, "_slice").agg(F.sum(weight).alias("_size"))
    return slice_sizes.withColumns(
        {
            "total": F.sum("_size").over(group_window),
            "_before": F.sum("_size").over(group_window.orderBy("_slice"))
            - col("_size"),
        }
    )
