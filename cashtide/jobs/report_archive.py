"""Publish the plans of stored runs as a report archive partitioned by run date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cashtide.operators.funding import build_report_rows, with_formatted_amounts
from cashtide.operators.runs import get_current_runs, build_run_plans
from cashtide.sources.stored import StoredTable


def publish_reports(
    runs: DataFrame, points: DataFrame, registry: DataFrame, output: str
) -> StoredTable:
    """Overwrite the report for each date in ``runs``, leaving other partitions unchanged.

    Only the latest run per wallet, segment and date is included. If all runs for a date have
    empty plans, the existing report for that date is deleted.
    """
    plans = build_run_plans(get_current_runs(runs), points)
    report_rows = build_report_rows(
        plans, ["run_date", "segment", "id_wallet"], registry
    ).withColumns(
        {name: col(name).cast("bigint") for name in ("prediccion", "escenario_alto")}
    )
    archive = StoredTable(
        runs.sparkSession,
        output,
        partition_by=["run_date"],
        sort_by=["report_order", "segment", "id_wallet", "fecha"],
    )
    run_dates = runs.select("run_date").distinct()
    return archive.upsert(
        with_formatted_amounts(report_rows), ["run_date"], replaced=run_dates
    )
