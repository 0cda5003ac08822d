"""Draft the funding sheet for the next two weeks from the ledger, in the sync job's input format."""

import logging
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from cashtide.configuration import Configuration
from cashtide.functions.dates import format_iso_date, is_weekend
from cashtide.functions.money import cash_need
from cashtide.jobs.extract import read_cashouts
from cashtide.operators.funding import build_plan_with_failures, build_report_rows
from cashtide.operators.series import SEGMENT_KEYS, segment_series
from cashtide.operators.sheet_audit import unpivot_provider_amounts
from cashtide.settings import PLAN_DAYS, ModelSettings, Period
from cashtide.sources.exports import export_file
from cashtide.sources.ledger import LedgerSource
from cashtide.sources.schemas import SHEET_HEADERS, SHEET_PROVIDERS
from cashtide.sources.workspace import materialize

logger = logging.getLogger(__name__)


class DraftResult(NamedTuple):
    """``left_out`` lists planned segments with no sheet column; ``failed`` lists failed fits."""

    path: str
    left_out: list[str]
    failed: list[dict]


def draft_sheet(
    spark: SparkSession,
    source: LedgerSource,
    current_exports: DataFrame,
    output: str,
    period: Period,
    config: Configuration,
    model: ModelSettings = ModelSettings(),
    sheet_id: int = 0,
) -> DraftResult:
    """Write ``<output>/<sheet_id>-<run date>.csv``, overwriting only that date's draft.

    Each weekday's prediction is allocated across its segment's sheet columns in the same
    proportions as the desks' current sheets. Weekends are left empty because Friday covers them.
    """
    series = segment_series(
        read_cashouts(spark, source, period, config.router), config.router
    )
    plan, failed_fits = build_plan_with_failures(
        series, SEGMENT_KEYS, config.registry, config.calendar, period.run_date, model
    )
    plan = materialize(build_report_rows(plan, ["segment", "ds"], config.registry))

    known_providers = array_intersect("sheet_columns", lit(list(SHEET_PROVIDERS)))
    segment_providers = config.registry.select(
        "segment", explode(known_providers).alias("provider")
    )
    unmapped_rows = plan.join(segment_providers, "segment", "left_anti")
    (unmapped_segments,) = unmapped_rows.agg(sort_array(collect_set("segment"))).first()
    for segment in unmapped_segments:
        logger.warning("left out %s: it has a plan but no sheet column", segment)

    amounts = (
        plan.filter(~is_weekend("ds"))
        .join(_compute_column_shares(segment_providers, current_exports), "segment")
        .groupBy("ds", "provider")
        .agg(
            F.sum(col("prediccion") * col("share"))
            .cast("decimal(36,2)")
            .alias("amount")
        )
    )
    path = f"{output}/{sheet_id}-{period.run_date:%Y%m%d}.csv"
    export_file(
        _render_sheet_csv(amounts, config.calendar, period.run_date), path, "text"
    )
    return DraftResult(path, unmapped_segments, failed_fits)


def _compute_column_shares(
    segment_providers: DataFrame, exports: DataFrame
) -> DataFrame:
    """Compute each column's ``share`` of its segment's funding. Split evenly if there was none."""
    provider_totals = (
        unpivot_provider_amounts(exports)
        .groupBy("provider")
        .agg(F.sum("amount").alias("placed"))
    )
    segment_window = Window.partitionBy("segment")
    weight = cash_need("placed")
    share = try_divide(weight, F.sum(weight).over(segment_window))
    equal_share = 1 / count("*").over(segment_window)
    return segment_providers.join(provider_totals, "provider", "left").withColumn(
        "share", coalesce(share, equal_share)
    )


def _render_sheet_csv(
    amounts: DataFrame, calendar: DataFrame, run_date: date
) -> DataFrame:
    """Render the whole CSV as one row: holiday dates and names, the header, and a line per day."""
    plan_dates = sequence(lit(run_date), lit(run_date + timedelta(PLAN_DAYS - 1)))
    days = amounts.sparkSession.range(1).select(explode(plan_dates).alias("ds"))
    amounts_by_provider = map_from_entries(collect_list(struct("provider", "amount")))
    holiday_names = sort_array(collect_set(concat_ws(" ", "country", "holiday")))
    holiday_label = regexp_replace(array_join(holiday_names, " / "), r'[\s,"]+', " ")
    provider_amounts = [
        try_element_at("amounts", lit(name)) for name in SHEET_PROVIDERS
    ]
    daily_rows = (
        days.join(
            amounts.groupBy("ds").agg(amounts_by_provider, F.sum("amount")),
            "ds",
            "left",
        )
        .join(calendar.groupBy("ds").agg(holiday_label), "ds", "left")
        .toDF("ds", "amounts", "total", "holidays")
    )
    fields = [format_iso_date("ds"), zeroifnull("total"), *provider_amounts]
    line = array_join(array(*(field.cast("string") for field in fields)), ",", "")
    holiday_date = when(isnotnull("holidays"), format_iso_date("ds"))
    day_struct = struct(
        "ds", holiday_date.alias("marked"), "holidays", line.alias("line")
    )
    return daily_rows.agg(sort_array(collect_list(day_struct)).alias("days")).select(
        concat_ws(
            "\n",
            concat_ws(",", lit("Holidays"), "days.marked"),
            concat_ws(",", lit("Observed in"), "days.holidays"),
            lit(",".join(SHEET_HEADERS)),
            "days.line",
        )
    )
