"""DuckDB SQL equivalent of the run status query, for the default settings."""

from cashtide.plans.ledger_sql import SEGMENT_DAILY_SERIES

SEGMENT_RUN_STATUS = f"""
SELECT segment, report_order, display_name,
       CASE WHEN n = 0 THEN 'no_data' WHEN n < 30 THEN 'too_short' ELSE 'processed' END AS status,
       n AS observed_days, last_ds,
       CAST(if(n < 30, 0, least(14, greatest(0, 31 - (DATE '2026-02-02' - last_ds)))) AS int)
           AS plan_rows,
       count(*) FILTER (n >= 30) OVER () AS processed_segments
FROM (
    SELECT segment, report_order, display_name, count(ds) AS n, max(ds) AS last_ds
    FROM segment_registry LEFT JOIN ({SEGMENT_DAILY_SERIES}) USING (segment) GROUP BY ALL
)
"""
