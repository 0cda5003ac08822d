"""Funding sheet reports, and checks for data quality issues that a reload would not surface."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from cashtide.functions.columns import with_columns_no_pushdown
from cashtide.functions.dates import month_start, parse_day
from cashtide.functions.delimited import unescape
from cashtide.functions.money import is_amount_present, parse_typed_amounts, total
from cashtide.operators.ordering import with_previous_value
from cashtide.operators.sheets import (
    COMMA_ONLY,
    EXPORT_KEYS,
    EXPORT_ORDER,
    amount_cells,
    parse_amounts,
    parse_selected_export_headers,
    sheet_records,
    validate_exports,
    with_amounts,
)
from cashtide.settings import Period
from cashtide.sources.schemas import SHEET_AMOUNTS, SHEET_HEADERS, SHEET_PROVIDERS
from cashtide.sources.workspace import materialize, stage

AMOUNT_TOLERANCE = 0.005


def _amount_column_name(position_col: str) -> Column:
    """Return the column name for a position in ``amounts``."""
    return get(lit(list(SHEET_AMOUNTS)), position_col)


def find_header_issues(exports: DataFrame) -> DataFrame:
    """Return the 'missing', 'repeated' or 'unknown' headers in valid exports."""
    expected = lit(list(SHEET_HEADERS))
    repeated = expr("filter(header, (name, at) -> array_position(header, name) <= at)")
    invalid_headers = concat(
        array_except(expected, "header"), array_except("header", expected), repeated
    )
    occurrences = expr("size(header) - size(array_remove(header, name))")
    issue_type = (
        when(~array_contains(expected, col("name")), "unknown")
        .when(occurrences == 0, "missing")
        .otherwise("repeated")
    )
    return exports.withColumn("name", explode(array_distinct(invalid_headers))).select(
        "export_id",
        "sheet_id",
        unescape("name").alias("header"),
        issue_type.alias("problem"),
        occurrences.alias("occurrences"),
    )


def find_rejected_cells(exports: DataFrame) -> DataFrame:
    """Return the non-blank amount cells in valid exports that cannot be parsed as numbers."""
    cells = with_columns_no_pushdown(
        sheet_records(exports), cells=amount_cells("record")
    )
    return (
        with_columns_no_pushdown(cells, amounts=parse_typed_amounts("cells"))
        .selectExpr("*", "posexplode(cells) AS (position, cell)")
        .filter(
            expr("amounts[position] IS NULL AND cell != ''") & is_amount_present("cell")
        )
        .select(
            "sheet_id",
            "export_id",
            "row_no",
            _amount_column_name("position").alias("column_name"),
            unescape("cell").alias("cell_text"),
        )
    )


def find_total_mismatches(exports: DataFrame) -> DataFrame:
    """Return records whose entered total differs from the provider sum by over half a cent."""
    provider_sum = " + ".join(
        f"coalesce(amounts[{i + 1}], 0)" for i in range(len(SHEET_PROVIDERS))
    )
    return (
        with_amounts(sheet_records(exports))
        .selectExpr(
            "sheet_id",
            "export_id",
            "row_no",
            "date_label",
            "amounts[0] AS total",
            f"{provider_sum} AS provider_sum",
        )
        .withColumn("difference", expr("coalesce(total, 0) - provider_sum"))
        .filter(F.abs("difference") > AMOUNT_TOLERANCE)
    )


def unpivot_provider_amounts(exports: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null provider amount. ``ds`` is null for non-date labels."""
    return (
        with_columns_no_pushdown(
            with_amounts(sheet_records(exports)), ds=parse_day("date_label")
        )
        .selectExpr("sheet_id", "ds", "posexplode(amounts) AS (position, amount)")
        .filter("position > 0 AND amount IS NOT NULL")
        .select(
            "sheet_id",
            "ds",
            _amount_column_name("position").alias("provider"),
            "amount",
        )
    )


def monthly_provider_totals(exports: DataFrame) -> DataFrame:
    """Sum funding by provider and month across all sheets. Undated amounts have a null month."""
    return (
        unpivot_provider_amounts(exports)
        .groupBy("provider", month_start("ds").alias("month_start"), "sheet_id")
        .agg(
            F.sum("amount").alias("amount"),
            count("*").alias("n_cells"),
            F.max("amount").alias("largest"),
        )
        .groupBy("provider", "month_start")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("n_cells").alias("n_cells"),
            count("*").alias("n_sheets"),
            F.max("largest").alias("largest"),
        )
    )


def funded_by_segment(
    exports: DataFrame, registry: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Sum funding by segment and day across all sheets. ``end_date`` is exclusive."""
    segment_providers = registry.selectExpr(
        "segment", "explode(array_distinct(sheet_columns)) AS provider"
    )
    return (
        unpivot_provider_amounts(exports)
        .filter((col("ds") >= start_date) & (col("ds") < end_date))
        .groupBy("provider", "ds")
        .agg(F.sum("amount").alias("amount"))
        .join(segment_providers, "provider")
        .groupBy("segment", "ds")
        .agg(F.sum("amount").alias("funded"))
    )


def compute_running_balance(
    exports: DataFrame, series: DataFrame, registry: DataFrame, period: Period
) -> DataFrame:
    """Compute sheet funding, payouts and the running balance per registered segment and day."""
    funded = funded_by_segment(exports, registry, period.start, period.run_date)
    paid = series.join(registry, "segment", "left_semi")
    running_window = Window.partitionBy("segment").orderBy("ds")
    return (
        funded.unionByName(paid, allowMissingColumns=True)
        .groupBy("segment", "ds")
        .agg(
            coalesce(F.sum("funded"), lit(0.0)).alias("funded"),
            total("y").alias("paid"),
        )
        .withColumn("balance", F.sum(col("funded") - col("paid")).over(running_window))
    )


def find_sync_outages(
    exports: DataFrame, delimiters: Sequence[str] = COMMA_ONLY
) -> DataFrame:
    """Return each sequence of consecutive invalid exports per sheet, with its last error.

    The preceding valid export is served during the outage and the next one ends it; either can be
    missing. ``stale_cells`` counts the amounts that differ between the two, and only those pairs
    are parsed. Grouping by the previous valid export identifies an outage and the export ending it.
    """
    validation_results = validate_exports(exports, delimiters).selectExpr(
        *EXPORT_KEYS,
        "outcome",
        "bad_row_no",
        "if(outcome = 'ok', struct(export_id, row_count), NULL) AS valid",
    )
    timeline = with_previous_value(
        materialize(validation_results), ["sheet_id"], EXPORT_ORDER, "valid", "served"
    )
    failure = when(isnull("valid"), struct(*EXPORT_ORDER, "outcome", "bad_row_no"))
    intervals = timeline.groupBy("sheet_id", "served").agg(
        F.min(failure).alias("first"),
        F.max(failure).alias("last"),
        count(failure).alias("n_failed"),
        F.max(when(isnotnull("valid"), struct(*EXPORT_ORDER))).alias("ending"),
    )
    outages = intervals.filter("n_failed > 0").selectExpr(
        "sheet_id",
        "first.export_id AS first_export_id",
        "first.fetched_at AS started_at",
        "ending.fetched_at AS ended_at",
        "n_failed",
        "last.outcome",
        "last.bad_row_no",
        "served.export_id AS served_export_id",
        "served.row_count AS served_rows",
        "if(served IS NULL, NULL, ending.export_id) AS export_id",
    )
    outages = stage(outages, "outages")

    export_pairs = outages.dropna(subset="export_id").selectExpr(
        "sheet_id", "export_id", "served_export_id AS previous_export_id"
    )
    export_ids = explode(array("export_id", "previous_export_id")).alias("export_id")
    parsed_exports = parse_selected_export_headers(
        exports, export_pairs.select("sheet_id", export_ids), delimiters
    )
    change_counts = (
        _diff_export_pairs(parsed_exports, export_pairs).groupBy("export_id").count()
    )
    stale_cells = when(isnotnull("export_id"), zeroifnull("count"))
    report = outages.join(change_counts, "export_id", "left").withColumn(
        "stale_cells", stale_cells
    )
    return report.drop("export_id", "count")


def diff_export_versions(exports: DataFrame) -> DataFrame:
    """Return the amounts that changed between consecutive valid exports of each sheet."""
    versions = materialize(exports.select(*EXPORT_KEYS))
    export_pairs = with_previous_value(
        versions, ["sheet_id"], EXPORT_ORDER, "export_id", "previous_export_id"
    )
    return _diff_export_pairs(exports, export_pairs)


def _diff_export_pairs(exports: DataFrame, export_pairs: DataFrame) -> DataFrame:
    """Return the amounts that differ between each ``export_id`` and its ``previous_export_id``.

    An export's records are emitted twice, as the new side of its own comparison and as the old side
    of the next, so that a single aggregation aligns both sides. Only records whose text or layout
    differs are then parsed.
    """
    comparisons = (
        export_pairs.filter("previous_export_id IS NOT NULL")
        .selectExpr(
            "struct(export_id, previous_export_id) AS step",
            "explode(array(export_id, previous_export_id)) AS member",
        )
        .groupBy(col("member").alias("export_id"))
        .agg(collect_list("step").alias("steps"))
    )
    tagged_records = (
        sheet_records(exports.join(comparisons, "export_id"))
        .filter("date_label IS NOT NULL")
        .withColumn("step", explode("steps"))
        .selectExpr(
            "sheet_id",
            "step.*",
            "date_label",
            "record",
            "if(export_id = step.export_id, row_no, NULL) AS new_row_no",
            "if(export_id = step.export_id, NULL, row_no) AS old_row_no",
        )
    )
    keys = ["sheet_id", "export_id", "previous_export_id", "date_label"]
    old = get("old", "position")
    new = get("new", "position")
    change_type = (
        when(old.isNull(), "set").when(new.isNull(), "cleared").otherwise("changed")
    )
    changed_records = (
        tagged_records.groupBy(*keys)
        .agg(
            max_by("record", "old_row_no").alias("old_record"),
            max_by("record", "new_row_no").alias("new_record"),
        )
        .filter("NOT old_record <=> new_record")
    )
    return (
        with_columns_no_pushdown(
            changed_records,
            old=parse_amounts("old_record"),
            new=parse_amounts("new_record"),
        )
        .withColumn("position", expr(f"explode(sequence(0, {len(SHEET_AMOUNTS) - 1}))"))
        .filter(~old.eqNullSafe(new))
        .select(
            *keys,
            _amount_column_name("position").alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
            change_type.alias("change_type"),
        )
    )
