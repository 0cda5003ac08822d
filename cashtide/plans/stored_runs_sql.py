"""DuckDB SQL implementations of the stored-run queries, for the default period."""

from cashtide.plans.ledger_sql import WALLET_SERIES
from cashtide.plans.models_sql import SEGMENT_HOLIDAYS

CURRENT_RUNS = """
SELECT * FROM forecast_runs
QUALIFY row_number() OVER (PARTITION BY id_wallet, segment, run_date ORDER BY run_id DESC) = 1
"""

FLOORED_POINTS = """
SELECT DISTINCT run_id, ds, if(yhat < 0, 0, yhat) AS yhat,
       if(yhat_lower < 0, 0, yhat_lower) AS yhat_lower,
       if(yhat_upper < 0, 0, yhat_upper) AS yhat_upper
FROM forecast_points
"""

UPCOMING_POINTS = f"""
SELECT DISTINCT * FROM ({CURRENT_RUNS}) JOIN forecast_points USING (run_id) WHERE ds >= run_date
"""

DUPLICATE_DAY_GATE = """
SELECT * FROM (SELECT run_id, ds, count(*) AS copies FROM forecast_points GROUP BY ALL)
JOIN (
    SELECT run_id, count(*) AS run_rows, count(DISTINCT ds) AS run_days
    FROM forecast_points GROUP BY ALL
) USING (run_id) WHERE copies > 1
"""

_WEEKEND_ROLLUP_COLUMNS = ", ".join(
    f"""CASE WHEN isodow(ds) = 5 AND lead(ds, 2) OVER run IS NOT NULL
             THEN p.{name} + lead(p.{name}, 1) OVER run + lead(p.{name}, 2) OVER run
             ELSE p.{name} END AS {name}"""
    for name in ("yhat", "yhat_lower", "yhat_upper")
)

FRIDAY_ROLLUP = f"""
SELECT run_id, ds, CAST(isodow(ds) - 1 AS int) AS dia_num,
       CASE WHEN isodow(ds) = 5 THEN 'incluye sab + dom'
            WHEN isodow(ds) > 5 THEN 'cubierto por viernes' ELSE '' END AS nota,
       {_WEEKEND_ROLLUP_COLUMNS}
FROM (SELECT run_id, ds, CAST(COLUMNS('yhat') AS decimal(28,2)) FROM ({FLOORED_POINTS})) p
WINDOW run AS (PARTITION BY run_id ORDER BY ds)
"""

STORED_HORIZON_ROWS = f"""
SELECT run_id, ds, CAST(row_number() OVER (PARTITION BY run_id ORDER BY ds) AS int) AS step,
       yhat, yhat_lower, yhat_upper
FROM (
    SELECT * FROM ({FLOORED_POINTS})
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ds DESC) <= 30
)
"""

STORED_RUN_PLAN = f"""
SELECT run_id, id_wallet, segment, run_date, ds,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY ds) AS int) AS plan_day,
       dia_num, nota, yhat, yhat_upper
FROM forecast_runs JOIN ({FRIDAY_ROLLUP}) USING (run_id) WHERE ds >= run_date QUALIFY plan_day <= 14
"""

_ROUNDED_AMOUNT_COLUMNS = ", ".join(
    f"CAST(if({name} % 2 = 0.5, floor({name}), round({name})) AS bigint) AS {alias}"
    for name, alias in (("yhat", "prediccion"), ("yhat_upper", "escenario_alto"))
)

REPORT_ARCHIVE_PUBLISH = rf"""
SELECT run_date, segment, id_wallet, report_order,
       regexp_replace(regexp_replace(left(display_name, 31), '[/\\]', '-', 'g'),
                      '[*?\[\]]', '', 'g') AS section,
       strftime(ds, '%Y-%m-%d') AS fecha, dia_num AS dia, nota, {_ROUNDED_AMOUNT_COLUMNS},
       format('{{:>15}}', format('{{:,}}', prediccion)) AS prediccion_text,
       format('{{:>15}}', format('{{:,}}', escenario_alto)) AS escenario_alto_text
FROM ({STORED_RUN_PLAN}) SEMI JOIN ({CURRENT_RUNS}) USING (run_id)
JOIN segment_registry USING (segment)
"""

BUSINESS_DAY_TRANSFERS = f"""
WITH upcoming AS MATERIALIZED ({UPCOMING_POINTS}), earlier_days AS (
    SELECT run_id, segment, ds AS point_ds,
           run_date + CAST(unnest(generate_series(0, ds - run_date)) AS int) AS candidate
    FROM upcoming
), latest_open AS (
    SELECT run_id, point_ds AS ds, max(candidate) AS open_ds
    FROM earlier_days e
    ANTI JOIN ({SEGMENT_HOLIDAYS}) h ON e.segment = h.segment AND candidate = h.ds
    WHERE isodow(candidate) <= 5 GROUP BY ALL
)
SELECT run_id, coalesce(open_ds, run_date) AS transfer_ds, count(*) AS days_covered,
       max(ds) AS last_covered_ds, sum(greatest(yhat, 0)) AS amount,
       sum(greatest(yhat_upper, 0)) AS high_amount
FROM upcoming LEFT JOIN latest_open USING (run_id, ds) GROUP BY ALL
"""

SEGMENT_CASH_CALL = f"""
SELECT segment, run_date, CAST(date_trunc('week', ds) AS date) AS week_start,
       count(DISTINCT id_wallet) AS n_wallets, count(*) AS n_points,
       sum(greatest(yhat, 0)) AS amount, sum(greatest(yhat_upper, 0)) AS high_amount
FROM ({UPCOMING_POINTS}) WHERE ds <= run_date + 13 GROUP BY ALL
"""

FORECAST_REVISIONS = f"""
WITH points AS ({FLOORED_POINTS}), runs AS (
    SELECT *,
           lag(run_id) OVER (PARTITION BY id_wallet, segment ORDER BY run_date) AS previous_run_id
    FROM ({CURRENT_RUNS})
)
SELECT runs.run_id, previous_run_id, later.ds, later.yhat, earlier.yhat AS previous_yhat,
       later.yhat - earlier.yhat AS revision
FROM runs JOIN points later ON later.run_id = runs.run_id AND later.ds >= run_date
JOIN points earlier ON earlier.run_id = previous_run_id AND earlier.ds = later.ds
"""

SCORED_POINTS = f"""
SELECT *, CAST(ds - run_date AS int) AS lead_days, abs(y - yhat) AS error_abs,
       CASE WHEN y != 0 THEN 100 * CAST(error_abs AS double) / y
            WHEN error_abs != 0 THEN CAST('infinity' AS double) END AS error_pct
FROM ({UPCOMING_POINTS}) JOIN ({WALLET_SERIES}) USING (id_wallet, segment, ds)
"""

STORED_FORECAST_ERRORS = f"""
SELECT run_id, segment, ds, lead_days, y, yhat, error_abs, error_pct FROM ({SCORED_POINTS})
"""

STORED_FORECAST_ACCURACY = f"""
SELECT segment, round_even(avg(error_abs), 0) AS mae, round_even(avg(error_pct), 1) AS mape,
       round_even(avg(error_pct) FILTER (y > 0), 1) AS mape_positive,
       round_even(sqrt(avg(error_abs ^ 2)), 0) AS rmse, count(*) AS days_evaluated
FROM ({SCORED_POINTS}) GROUP BY segment
"""

ACCURACY_BY_LEAD_TIME = f"""
SELECT segment, lead_days, count(*) AS n_days, avg(error_abs) AS mae, avg(yhat - y) AS bias,
       count(*) FILTER (y BETWEEN yhat_lower AND yhat_upper) / count(*) AS coverage,
       count(*) FILTER (y > greatest(yhat_upper, 0)) AS short_days,
       sum(greatest(y - greatest(yhat_upper, 0), 0)) AS shortfall
FROM ({SCORED_POINTS}) WHERE COLUMNS('yhat') IS NOT NULL GROUP BY ALL
"""

CALIBRATED_HIGH_SCENARIO = f"""
WITH buffers AS (
    SELECT segment, count(*) AS n, list_sort(list(y - yhat))[(9 * count(*) + 9) // 10] AS buffer
    FROM ({SCORED_POINTS}) WHERE yhat IS NOT NULL GROUP BY segment
)
SELECT run_id, segment, ds, coalesce(n, 0) AS n_residuals, buffer,
       if(yhat_upper < 0, 0, yhat_upper) AS yhat_upper,
       if(yhat + buffer < 0, 0, yhat + buffer) AS calibrated_upper
FROM ({UPCOMING_POINTS}) LEFT JOIN buffers USING (segment) WHERE run_date = DATE '2026-02-02'
"""

HIGH_SCENARIO_AUDIT = f"""
WITH days AS MATERIALIZED (
    SELECT * FROM ({SCORED_POINTS}) WHERE yhat IS NOT NULL AND yhat_upper IS NOT NULL
), buffers AS (
    SELECT runs.segment, runs.run_date,
           list_sort(list(y - yhat))[(9 * count(*) + 9) // 10] AS buffer
    FROM (SELECT DISTINCT segment, run_date FROM days) runs
    JOIN days ON days.segment = runs.segment AND ds < runs.run_date
    GROUP BY runs.segment, runs.run_date
), judged AS (
    SELECT segment, unnest(['stored', 'recalibrated']) AS scenario,
           y - greatest(unnest([yhat_upper, yhat + buffer]), 0) AS excess
    FROM days JOIN buffers USING (segment, run_date)
)
SELECT segment, scenario, count(*) AS n_days, count(*) FILTER (excess > 0) AS short_days,
       sum(greatest(excess, 0)) AS shortfall, sum(greatest(-excess, 0)) AS surplus,
       CASE WHEN (10 * short_days - n_days) ** 2 <= 36 * n_days THEN 'calibrated'
            WHEN 10 * short_days > n_days THEN 'too_low' ELSE 'too_high' END AS verdict
FROM judged GROUP BY segment, scenario
"""

TOP_UP_BALANCES = f"""
WITH RECURSIVE plan_days AS MATERIALIZED (
    SELECT run_id, ds, plan_day, dia_num, coalesce(yhat_upper, 0) AS target, coalesce(y, 0) AS paid
    FROM ({STORED_RUN_PLAN}) SEMI JOIN ({CURRENT_RUNS}) USING (run_id)
    LEFT JOIN ({WALLET_SERIES}) USING (id_wallet, segment, ds)
    WHERE ds <= DATE '2026-02-01'
), openings AS (
    SELECT run_id, plan_day, CAST(0 AS decimal(38,2)) AS opening FROM plan_days WHERE plan_day = 1
    UNION ALL
    SELECT run_id, plan_day + 1, if(dia_num < 5, greatest(opening, target), opening) - paid
    FROM openings JOIN plan_days USING (run_id, plan_day)
)
SELECT run_id, ds, opening, if(dia_num < 5, greatest(target - opening, 0), 0) AS top_up, paid,
       opening + top_up - paid AS closing
FROM openings JOIN plan_days USING (run_id, plan_day)
"""
