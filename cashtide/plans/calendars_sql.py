"""Reference DuckDB SQL for the rule-based holiday calendar, using the default period."""

from cashtide.plans.ledger_sql import CASHOUTS
from cashtide.presets import DESTINATION_CODES

# The published dates of Easter Sunday in and around the period.
EASTER_SUNDAYS = ["2024-03-31", "2025-04-20", "2026-04-05", "2027-03-28"]

RULE_CALENDAR = f"""
WITH RECURSIVE dated AS (
    SELECT DISTINCT country, holiday, observance,
           start + coalesce(CAST((weekday + 8 - isodow(start)) % 7 AS int), 0) AS ds
    FROM (
        SELECT *, coalesce(offset_days, 0) + CASE anchor WHEN 'easter' THEN easter
            WHEN 'date' THEN TRY_CAST(year(easter) || '-' || month || '-' || day AS date)
        END AS start
        FROM holiday_rules, unnest(CAST({EASTER_SUNDAYS} AS date[])) AS sundays(easter)
    )
    WHERE scope = 'public'
      AND year(easter) BETWEEN coalesce(first_year, 1) AND coalesce(last_year, 9999)
), settled AS (
    SELECT country, ds, holiday FROM dated WHERE ds IS NOT NULL
    UNION
    SELECT country, ds + if(isodow(ds) = 7, 1, -1), holiday || ' (observed)' FROM dated
    WHERE observance = 'nearest' AND isodow(ds) > 5 OR observance = 'sunday' AND isodow(ds) = 7
), waiting AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY ds, holiday) AS turn
    FROM dated WHERE observance = 'next_free' AND isodow(ds) > 5
), moved AS (
    SELECT country, 0 AS turn, '' AS holiday, list(ds) AS taken FROM settled GROUP BY country
    UNION ALL
    SELECT country, waiting.turn, waiting.holiday, taken || [
        day FOR day IN [ds + CAST(n AS int) FOR n IN range(1, 366)]
        IF isodow(day) < 6 AND NOT list_contains(taken, day)
    ][:1]
    FROM moved JOIN waiting USING (country) WHERE waiting.turn = moved.turn + 1
)
FROM (
    FROM settled UNION SELECT country, taken[-1], holiday || ' (observed)' FROM moved WHERE turn > 0
) WHERE year(ds) IN (2025, 2026)
"""

RULE_HOLIDAY_PAYOUTS = f"""
WITH calendar AS MATERIALIZED ({RULE_CALENDAR}), paid AS MATERIALIZED (
    SELECT (MAP {DESTINATION_CODES})[des_dest_ent_country] AS country, ds,
           coalesce(sum(amount_trx), 0) AS y, count(*) AS n_rows
    FROM ({CASHOUTS}) GROUP BY ALL
), ordinary AS (
    FROM paid ANTI JOIN calendar USING (country, ds)
)
SELECT country, ds, holiday,
       if(ds < DATE '2026-02-02', coalesce(n_rows, 0), NULL) AS n_rows,
       if(ds < DATE '2026-02-02', coalesce(y, 0), NULL) AS amount,
       (SELECT avg(ordinary.y) FROM ordinary
        WHERE ordinary.country = calendar.country AND isodow(ordinary.ds) = isodow(calendar.ds)
       ) AS usual_amount
FROM calendar LEFT JOIN paid USING (country, ds)
"""
