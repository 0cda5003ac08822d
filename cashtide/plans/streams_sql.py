"""DuckDB SQL equivalents of the streaming jobs' final tables, assuming a UTC session."""

from cashtide.plans.corridors_sql import PROVIDER_COUNTRY_DAILY
from cashtide.plans.ledger_sql import MONTH_EDGE, OPEN_ENDED_MATCHES
from cashtide.plans.sheets_sql import CURRENT_ROWS

OPEN_ENDED_ROUTED = f"SELECT *, unnest(segments) AS segment FROM ({OPEN_ENDED_MATCHES})"

STREAM_SEGMENT_DAILY_SERIES = f"""
SELECT segment, ds, coalesce(sum(amount_trx), 0) AS y, count(*) AS n_rows, {MONTH_EDGE} AS fin_mes
FROM ({OPEN_ENDED_ROUTED}) GROUP BY ALL
"""

STREAM_TRAILING_OUTFLOW = f"""
SELECT segment, time_bucket(INTERVAL 6 HOUR, dat_transaction) - to_hours(back) AS window_start,
       coalesce(sum(amount_trx), 0) AS amount, count(*) AS n_rows, max(amount_trx) AS largest
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM ({OPEN_ENDED_ROUTED})) GROUP BY ALL
"""

STREAM_UNIQUE_CASHOUTS = f"""
SELECT DISTINCT id_transaction, id_wallet, dat_transaction, amount_trx, segments
FROM ({OPEN_ENDED_MATCHES})
"""

STREAM_HIGH_SCENARIO_ALERTS = f"""
WITH limits AS (
    SELECT id_wallet, segment, ds, run_id, greatest(yhat_upper, 0) AS high_scenario
    FROM forecast_runs JOIN forecast_points USING (run_id)
    WHERE run_date <= ds AND yhat_upper IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_wallet, segment, ds
                               ORDER BY run_date DESC, run_id DESC) = 1
), paid AS (
    SELECT id_wallet, segment, ds, coalesce(sum(amount_trx), 0) AS y
    FROM ({OPEN_ENDED_ROUTED}) GROUP BY ALL
)
SELECT id_wallet, segment, ds, run_id, y, high_scenario, y - high_scenario AS excess
FROM paid JOIN limits USING (id_wallet, segment, ds) WHERE y > high_scenario
"""

STREAM_CSV_PROVIDER_DAILY = PROVIDER_COUNTRY_DAILY

STREAM_SHEET_RELOAD = CURRENT_ROWS
