"""Daily job that reads the ledger and writes a dated report of each segment's funding needs."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, when

from cashtide.configuration import Configuration
from cashtide.functions.money import format_amount
from cashtide.jobs.extract import read_cashouts
from cashtide.operators.forecasting import fit_registered_series
from cashtide.operators.funding import (
    REPORT_HEADINGS,
    build_plan_from_fits,
    build_report_rows,
)
from cashtide.operators.series import SEGMENT_KEYS, require_unique_days, segment_series
from cashtide.settings import ModelSettings, Period
from cashtide.sources.exports import ExportFolder
from cashtide.sources.ledger import LedgerSource
from cashtide.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Partition column of the report: one directory per segment, named to sort in report order.
SECTION_FOLDER = "tab"


def publish_funding_report(
    spark: SparkSession,
    source: LedgerSource,
    output: str,
    period: Period,
    config: Configuration,
    model: ModelSettings = ModelSettings(),
    file_format: str = "parquet",
) -> ExportFolder:
    """Write the report to ``<output>/run_date=<date>``, overwriting only that partition.

    The report metadata records the number of segments ``processed`` and lists those ``skipped``
    due to no data, insufficient history or a failed fit. Skipped segments do not block the others.
    """
    cashouts = read_cashouts(spark, source, period, config.router)
    series = require_unique_days(segment_series(cashouts, config.router), SEGMENT_KEYS)
    fits = materialize(
        fit_registered_series(
            series, SEGMENT_KEYS, config.registry, config.calendar, model
        )
    )
    summary = _summarize(fits, config.registry)

    plan = build_plan_from_fits(
        fits, SEGMENT_KEYS, config.calendar, period.run_date, model
    )
    report = (
        build_report_rows(plan, SEGMENT_KEYS, config.registry)
        .withColumn(SECTION_FOLDER, _section_partition_value())
        .sortWithinPartitions(SECTION_FOLDER, "fecha")
        .withColumnsRenamed(REPORT_HEADINGS)
    )
    folder = ExportFolder(spark, f"{output}/run_date={period.run_date}")
    return folder.replace(report, file_format, [SECTION_FOLDER], summary)


def format_report(report: DataFrame) -> DataFrame:
    """Sort a stored report for display and format its amounts as aligned strings."""
    amount_columns = (REPORT_HEADINGS["prediccion"], REPORT_HEADINGS["escenario_alto"])
    return (
        report.orderBy("report_order", "segment", REPORT_HEADINGS["fecha"])
        .select("section", *REPORT_HEADINGS.values())
        .withColumns({heading: format_amount(heading) for heading in amount_columns})
        .fillna("")
    )


def _section_partition_value() -> Column:
    """Build a unique partition value for each segment.

    Names that are not short, plain lowercase text are replaced with their SHA-256 hash, to support
    file systems that are case-insensitive or restrict file names.
    """
    is_safe_name = col("segment").rlike(r"\A[a-z0-9_-]{0,200}\z")
    name = when(is_safe_name, col("segment")).otherwise(
        expr("'~' || sha2(segment, 256)")
    )
    return format_string("%03d-%s", "report_order", name)


def _summarize(fits: DataFrame, registry: DataFrame) -> dict:
    """Log and return a run summary. Collects one row per registered segment to the driver."""
    outcomes = registry.join(fits, "segment", "left").selectExpr(
        "report_order",
        "segment",
        "coalesce(health.status, 'no_data') AS status",
        "coalesce(n_days, 0) AS observed_days",
        "health.error",
    )
    outcomes = sorted(outcomes.collect())
    skipped = [row for row in outcomes if row.status != "fitted"]
    for row in skipped:
        detail = row.error or f"{row.observed_days} days"
        logger.warning("skipped %s: %s (%s)", row.segment, row.status, detail)
    processed_count = len(outcomes) - len(skipped)
    logger.info("%d segments processed", processed_count)
    return {"processed": processed_count, "skipped": [row.asDict() for row in skipped]}
