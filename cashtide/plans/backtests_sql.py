"""Reference DuckDB SQL for the backtest folds and baseline, using the default settings."""

from cashtide.plans.ledger_sql import SEGMENT_DAILY_SERIES

BACKTEST_FOLD_ROWS = f"""
SELECT segment, cutoff, ds, if(ds <= cutoff, 'train', 'holdout') AS role, y,
       ds > cutoff AND ds <= max(ds) FILTER (ds <= cutoff) OVER fold + 30 AS scored
FROM (
    SELECT *, DATE '2025-07-01' + CAST(30 * unnest(range(7)) AS int) AS cutoff
    FROM ({SEGMENT_DAILY_SERIES})
) WHERE ds <= cutoff + 30
WINDOW fold AS (PARTITION BY segment, cutoff)
QUALIFY count(*) FILTER (ds <= cutoff) OVER fold >= 2 AND max(ds) OVER fold > cutoff
"""

BASELINE_BACKTEST = f"""
WITH fold_rows AS MATERIALIZED (SELECT *, isodow(ds) AS dow FROM ({BACKTEST_FOLD_ROWS})),
recent AS (
    SELECT segment, cutoff, dow, list_avg(list(y ORDER BY ds DESC)[:4]) AS same_weekday
    FROM fold_rows WHERE role = 'train' GROUP BY ALL
), overall AS (
    SELECT segment, cutoff, avg(y) AS any_day FROM fold_rows WHERE role = 'train' GROUP BY ALL
), misses AS (
    SELECT segment, cutoff, y, abs(y - coalesce(same_weekday, any_day)) AS miss
    FROM fold_rows JOIN overall USING (segment, cutoff)
    LEFT JOIN recent USING (segment, cutoff, dow)
    WHERE scored
)
SELECT segment, cutoff, count(*) AS days_evaluated, avg(miss) AS mae, sqrt(avg(miss ^ 2)) AS rmse,
       100 * sum(miss) / nullif(sum(abs(y)), 0) AS wape
FROM misses GROUP BY ALL
"""
