"""DuckDB SQL equivalents of the exact (non-approximate) demand queries, for the default period."""

from cashtide.plans.ledger_sql import MONTH_START, ROUTED, SEGMENT_DAILY_SERIES
from cashtide.plans.models_sql import SEGMENT_HOLIDAYS
from cashtide.presets import SEGMENT_NAMES

SEGMENT_CURRENCY_MIX = f"""
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY segment, month_start), 0) AS share
FROM (
    SELECT segment, {MONTH_START} AS month_start, cod_dest_acc_currency, count(*) AS n_rows,
           coalesce(sum(amount_trx), 0) AS amount
    FROM ({ROUTED}) GROUP BY ALL
)
"""

CALENDAR_DEMAND_PROFILE = f"""
WITH feasts AS (SELECT DISTINCT segment, ds, true AS is_feast FROM ({SEGMENT_HOLIDAYS}))
SELECT segment, CAST(isodow(ds) - 1 AS int) AS dia_num, fin_mes,
       coalesce(is_feast, false) AS is_holiday, count(*) AS n_days, avg(y) AS mean_y,
       avg(y) / nullif(any_value(overall), 0) AS lift
FROM (SELECT *, avg(y) OVER (PARTITION BY segment) AS overall FROM ({SEGMENT_DAILY_SERIES}))
LEFT JOIN feasts USING (segment, ds) GROUP BY ALL
"""

PEAK_CASH_NEED = f"""
WITH series AS MATERIALIZED ({SEGMENT_DAILY_SERIES}), spans AS (
    SELECT starts.segment, window_days, sum(y) AS peak_amount, start_ds, count(*) AS active_days
    FROM (SELECT segment, ds AS start_ds, unnest([1, 3, 7, 14]) AS window_days FROM series) starts
    JOIN series ON series.segment = starts.segment
        AND ds >= start_ds AND ds < start_ds + window_days
    GROUP BY ALL
)
SELECT * FROM spans
QUALIFY row_number() OVER (PARTITION BY segment, window_days
                           ORDER BY peak_amount DESC, start_ds) = 1
"""

_SEGMENT_SUMS = ", ".join(
    f"sum(y) FILTER (segment = '{name}') AS {name}" for name in SEGMENT_NAMES
)

SEGMENT_OUTFLOW_WIDE = f"""
SELECT ds, sum(y) AS total, {_SEGMENT_SUMS},
       sum(y) FILTER (segment NOT IN {SEGMENT_NAMES}) AS other_segments
FROM ({SEGMENT_DAILY_SERIES}) GROUP BY ds
"""

WALLET_CONCENTRATION = f"""
WITH wallets AS (
    SELECT segment, {MONTH_START} AS month_start, id_wallet, coalesce(sum(amount_trx), 0) AS amount
    FROM ({ROUTED}) GROUP BY ALL
), shares AS (
    SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY segment, month_start), 0) AS share
    FROM wallets
)
SELECT segment, month_start,
       CAST(row_number() OVER (PARTITION BY segment, month_start ORDER BY amount DESC, id_wallet)
            AS int) AS wallet_rank,
       id_wallet, amount, share
FROM shares WHERE id_wallet IS NOT NULL QUALIFY wallet_rank <= 10
"""
