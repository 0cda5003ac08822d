"""DuckDB SQL equivalents of the feature engineering and scoring steps, for the default settings."""

from cashtide.plans.ledger_sql import MONTH_EDGE, SEGMENT_DAILY_SERIES

WEEKLY_TERMS = ", ".join(
    f"{trig_fn}(2 * pi() * {order} * (((ds - DATE '1970-01-01') % 7 + 7) % 7) / 7) AS {trig_fn}{order}"
    for order in (1, 2, 3)
    for trig_fn in ("sin", "cos")
)

SEGMENT_HOLIDAYS = """
WITH listed AS (
    SELECT segment, [code FOR code IN holiday_countries IF code IS NOT NULL] AS named,
           CASE WHEN len(named) > 0 THEN named ELSE ['CO'] END AS codes
    FROM segment_registry
), spread AS (
    SELECT segment, unnest(codes) AS code, unnest(range(len(codes))) = len(codes) - 1 AS is_last
    FROM listed
)
SELECT segment, ds, holiday, bool_or(is_last) AS in_effect
FROM spread JOIN holiday_calendar ON country = if(code = 'UK', 'GB', code) GROUP BY ALL
"""

MODELLED_SERIES = f"""
SELECT segment, ds, y,
       row_number() OVER (PARTITION BY segment ORDER BY ds) - 1 AS day_no,
       count(*) OVER whole AS n_days,
       min(ds) OVER whole AS first_ds,
       max(ds) OVER whole AS last_ds,
       CAST(coalesce(nullif(max(abs(y)) OVER whole, 0), 1) AS double) AS y_scale
FROM ({SEGMENT_DAILY_SERIES}) SEMI JOIN segment_registry USING (segment)
WINDOW whole AS (PARTITION BY segment)
QUALIFY n_days >= 30
"""

TREND_CHANGEPOINTS = f"""
SELECT segment, CAST(j AS int) AS j, ds, (ds - first_ds) / (last_ds - first_ds) AS t, y_scale
FROM (
    SELECT *, unnest(generate_series(1, least(25, h - 1))) AS j
    FROM (SELECT *, 4 * n_days // 5 AS h FROM ({MODELLED_SERIES}))
) WHERE day_no = round(j * (h - 1) / least(25, h - 1))
"""

MODEL_FEATURE_FRAME = f"""
WITH series AS MATERIALIZED ({MODELLED_SERIES}), frame AS (
    SELECT segment, ds, y, first_ds, last_ds FROM series
    UNION ALL
    SELECT segment, ds + CAST(unnest(generate_series(1, 30)) AS int), NULL, first_ds, last_ds
    FROM series WHERE ds = last_ds
), feasts AS (
    SELECT segment, ds, list_sort(list(holiday)) AS feast_names
    FROM ({SEGMENT_HOLIDAYS}) WHERE in_effect GROUP BY ALL
)
SELECT segment, ds, y, (ds - first_ds) / (last_ds - first_ds) AS t, {MONTH_EDGE} AS fin_mes,
       {WEEKLY_TERMS}, coalesce(feast_names, []) AS holidays
FROM frame LEFT JOIN feasts USING (segment, ds)
"""

SCORED_SAVED_MODELS = f"""
WITH usable AS (
    SELECT *, [y_scale, k, m, sigma, edge_effect] || weekly || [p.t FOR p IN changepoints]
              || [p.delta FOR p IN changepoints] || [h.effect FOR h IN holidays] AS numbers
    FROM saved_models
    WHERE first_ds < last_ds AND len(weekly) = 6 AND changepoints IS NOT NULL
      AND len([1 FOR x IN numbers IF x IS NULL OR NOT isfinite(x)]) = 0
      AND len([1 FOR h IN holidays IF h.holiday IS NULL]) = 0
), horizon AS (
    SELECT *, (ds - first_ds) / (last_ds - first_ds) AS u, {WEEKLY_TERMS}
    FROM (SELECT *, last_ds + CAST(unnest(generate_series(1, 30)) AS int) AS ds FROM usable)
), feasts AS (
    SELECT country AS holiday_country, ds, list(holiday) AS feast_names
    FROM holiday_calendar GROUP BY ALL
)
SELECT model_id, id_wallet, segment, ds,
       y_scale * (m + k * u + coalesce(
           list_sum([p.delta * greatest(0, u - p.t) FOR p IN changepoints]), 0)) AS trend,
       y_scale * list_dot_product(horizon.weekly, [sin1, cos1, sin2, cos2, sin3, cos3]) AS weekly,
       y_scale * coalesce(list_sum(
           [h.effect FOR h IN horizon.holidays IF list_contains(feast_names, h.holiday)]), 0)
           AS holidays,
       y_scale * edge_effect * {MONTH_EDGE} AS month_edge,
       1.2816 * abs(y_scale) * sqrt(sigma ^ 2 + 2 * len(changepoints)
           * coalesce(list_avg([abs(p.delta) FOR p IN changepoints]), 0) ^ 2 * (u - 1) ^ 3 / 3)
           AS half_width
FROM horizon LEFT JOIN feasts USING (holiday_country, ds)
"""

SAVED_MODEL_COMPONENTS = f"""
SELECT model_id, ds, trend, weekly, holidays, month_edge FROM ({SCORED_SAVED_MODELS})
"""

SAVED_MODEL_FORECAST = f"""
SELECT model_id, id_wallet, segment, ds, greatest(p, 0) AS yhat,
       greatest(p - half_width, 0) AS yhat_lower, greatest(p + half_width, 0) AS yhat_upper
FROM (SELECT *, trend + weekly + holidays + month_edge AS p FROM ({SCORED_SAVED_MODELS}))
"""
