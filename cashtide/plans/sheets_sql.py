"""DuckDB SQL implementations of the sheet queries."""

from cashtide.plans.corridors_sql import IS_WELL_QUOTED, NUMBER, UNQUOTED_FIELDS
from cashtide.plans.ledger_sql import MONTH_START, SEGMENT_DAILY_SERIES
from cashtide.sources.schemas import SHEET_AMOUNTS, SHEET_HEADERS, SHEET_PROVIDERS

_OUTER_PADDING = r"^[\s\v\p{Z}\x{FEFF}]+|[\s\v\p{Z}\x{FEFF}]+$"

EXPECTED_HEADERS = f"""
SELECT unnest({list(SHEET_HEADERS)}) AS header,
       unnest({list(SHEET_HEADERS.values())}) AS column_name
"""

RECORDS = rf"""
WITH pieces AS (
    SELECT export_id, sheet_id,
           [regexp_replace(piece, '\r?\n$', '') FOR piece IN regexp_extract_all(
               regexp_extract(csv_text, '(?s)^[^\n]*\n[^\n]*\n(.*)', 1),
               '(?:[^"\n]|"[^"]*"?)+\n?')] AS texts
    FROM sheet_exports WHERE http_status BETWEEN 200 AND 299
), numbered AS (
    SELECT export_id, sheet_id, unnest(filled) AS record,
           CAST(unnest(range(len(filled))) AS int) AS row_no
    FROM (SELECT *, [one FOR one IN texts IF one != ''] AS filled FROM pieces)
)
SELECT *, {IS_WELL_QUOTED} AS is_well_quoted, {UNQUOTED_FIELDS} AS fields FROM numbered
"""

SHEET_LOAD_LOG = f"""
WITH faults AS (
    SELECT *,
           len(fields) - first(len(fields)) OVER (PARTITION BY export_id ORDER BY row_no) AS extra,
           CASE WHEN NOT is_well_quoted THEN 'bad_quotes' WHEN extra < 0 THEN 'too_few_fields'
                WHEN extra > 0 THEN 'too_many_fields' END AS fault
    FROM ({RECORDS})
), verdicts AS (
    SELECT export_id, coalesce(arg_min(fault, row_no), 'ok') AS verdict,
           min(row_no) FILTER (fault IS NOT NULL) AS bad_row_no, count(*) - 1 AS n
    FROM faults GROUP BY export_id
)
SELECT export_id, sheet_id,
       CASE WHEN http_status BETWEEN 200 AND 299 AND csv_text IS NOT NULL
            THEN coalesce(verdict, 'no_header') ELSE 'fetch_failed' END AS outcome,
       bad_row_no, if(verdict = 'ok', n, NULL) AS row_count
FROM sheet_exports LEFT JOIN verdicts USING (export_id)
"""

VALID_EXPORTS = f"""
SELECT export_id, sheet_id, fetched_at, lag(export_id) OVER sheet AS previous_export_id,
       lead(export_id) OVER sheet IS NULL AS is_current
FROM sheet_exports JOIN ({SHEET_LOAD_LOG}) USING (export_id, sheet_id) WHERE outcome = 'ok'
WINDOW sheet AS (PARTITION BY sheet_id ORDER BY fetched_at, export_id)
"""

CURRENT_EXPORTS = f"SELECT * FROM ({VALID_EXPORTS}) WHERE is_current"

VALID_RECORDS = (
    f"SELECT * FROM ({RECORDS}) SEMI JOIN ({VALID_EXPORTS}) USING (export_id)"
)

CELLS = f"""
WITH spread AS MATERIALIZED (
    SELECT export_id, sheet_id, row_no,
           unnest(fields) AS cell_text, unnest(range(len(fields))) AS place
    FROM ({VALID_RECORDS})
), places AS (
    SELECT export_id, column_name, min(place) AS place
    FROM spread JOIN ({EXPECTED_HEADERS}) ON row_no = 0 AND cell_text = header GROUP BY ALL
)
SELECT sheet_id, export_id, row_no, column_name, cell_text,
       regexp_replace(replace(cell_text, ',', ''), '{_OUTER_PADDING}', '', 'g') AS digits,
       CASE WHEN regexp_full_match(digits, '{NUMBER}') AND isfinite(TRY_CAST(digits AS double))
            THEN TRY_CAST(digits AS double) END AS amount
FROM spread LEFT JOIN places USING (export_id, place) WHERE row_no > 0
"""

_AMOUNT_COLUMNS = ", ".join(
    f"max(amount) FILTER (column_name = '{name}') AS {name}" for name in SHEET_AMOUNTS
)

SHEET_ROWS_CLEAN = f"""
SELECT export_id, sheet_id, row_no,
       nullif(regexp_replace(max(cell_text) FILTER (column_name = 'date_label'),
                             '{_OUTER_PADDING}', '', 'g'), '') AS date_label,
       {_AMOUNT_COLUMNS}
FROM ({CELLS}) GROUP BY export_id, sheet_id, row_no
"""

CURRENT_ROWS = f"""
SELECT sheet_id, * EXCLUDE (sheet_id)
FROM ({SHEET_ROWS_CLEAN}) SEMI JOIN ({CURRENT_EXPORTS}) USING (export_id)
"""

RELOADED_TABLE_WITHOUT_NEW_IDS = f"""
SELECT CAST(NULL AS bigint) AS id, * FROM ({CURRENT_ROWS})
UNION ALL BY NAME
SELECT * FROM funding_rows
WHERE coalesce(id, 0) = 0 OR sheet_id NOT IN (SELECT sheet_id FROM ({CURRENT_EXPORTS}))
"""

FUNDING_CATALOG_PUBLISH = f"""
WITH fates AS (
    SELECT *, 'inserted' AS fate FROM ({CURRENT_ROWS})
    UNION ALL BY NAME
    SELECT *, if(coalesce(id, 0) = 0 OR date_label IS NULL
                 OR sheet_id NOT IN (SELECT sheet_id FROM ({CURRENT_EXPORTS})),
                 'kept', 'deleted') AS fate
    FROM funding_rows
    UNION ALL BY NAME
    SELECT sheet_id FROM sheet_exports
)
SELECT sheet_id, newest.export_id,
       count(*) FILTER (fate != 'inserted') AS rows_before,
       count(*) FILTER (fate = 'kept') AS rows_kept,
       count(*) FILTER (fate = 'deleted') AS rows_deleted,
       count(*) FILTER (fate = 'inserted') AS rows_inserted,
       count(*) FILTER (fate != 'deleted') AS rows_after,
       CAST(sum(if(fate != 'deleted', list_count([{", ".join(SHEET_PROVIDERS)}]), 0)) AS bigint)
           AS n_amounts
FROM fates LEFT JOIN ({CURRENT_EXPORTS}) newest USING (sheet_id) GROUP BY ALL
"""

SHEET_SYNC_REPORT = f"""
WITH checked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sheet_id ORDER BY fetched_at, export_id) AS nth
    FROM sheet_exports JOIN ({SHEET_LOAD_LOG}) USING (export_id, sheet_id)
)
SELECT sheet_id, arg_max(export_id, nth) FILTER (outcome = 'ok') AS loaded_export_id,
       arg_max(row_count, nth) AS inserted, arg_max(export_id, nth) AS newest_export_id,
       nullif(arg_max(outcome, nth), 'ok') AS error, arg_max_null(bad_row_no, nth) AS bad_row_no
FROM checked GROUP BY sheet_id
"""

SHEET_TABLE_UPSERT = f"""
WITH winners AS MATERIALIZED (
    SELECT clean.sheet_id, clean.* EXCLUDE (sheet_id, row_no)
    FROM ({SHEET_ROWS_CLEAN}) clean JOIN sheet_exports USING (export_id, sheet_id)
    WHERE date_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sheet_id, date_label
                               ORDER BY fetched_at DESC, export_id DESC, row_no DESC) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM funding_rows ANTI JOIN winners USING (sheet_id, date_label)
"""

SHEET_HEADER_DRIFT = f"""
WITH headers AS MATERIALIZED (SELECT * FROM ({VALID_RECORDS}) WHERE row_no = 0), mentions AS (
    SELECT export_id, sheet_id, unnest(fields) AS header, 1 AS is_found FROM headers
    UNION ALL
    SELECT export_id, sheet_id, unnest({list(SHEET_HEADERS)}), 0 FROM headers
)
SELECT export_id, sheet_id, header,
       CASE WHEN min(is_found) = 1 THEN 'unknown' WHEN sum(is_found) = 0 THEN 'missing'
            WHEN sum(is_found) > 1 THEN 'repeated' END AS problem,
       CAST(sum(is_found) AS int) AS occurrences
FROM mentions GROUP BY export_id, sheet_id, header HAVING problem IS NOT NULL
"""

SHEET_REJECTED_CELLS = f"""
SELECT sheet_id, export_id, row_no, column_name, cell_text
FROM ({CELLS}) SEMI JOIN ({CURRENT_EXPORTS}) USING (export_id)
WHERE column_name != 'date_label' AND amount IS NULL AND digits != ''
"""

_PROVIDER_SUM = " + ".join(f"coalesce({name}, 0)" for name in SHEET_PROVIDERS)

SHEET_TOTAL_CHECK = f"""
SELECT sheet_id, export_id, row_no, date_label, total, {_PROVIDER_SUM} AS provider_sum,
       coalesce(total, 0) - provider_sum AS difference
FROM ({CURRENT_ROWS}) WHERE abs(difference) > 0.005
"""

PROVIDER_AMOUNTS = f"""
SELECT sheet_id, provider, amount,
       CASE WHEN length(date_label) = 10
                 AND CAST(TRY_CAST(date_label AS date) AS varchar) = date_label
            THEN TRY_CAST(date_label AS date) END AS ds
FROM ({CURRENT_ROWS}) UNPIVOT (amount FOR provider IN ({", ".join(SHEET_PROVIDERS)}))
"""

SHEET_PROVIDER_MONTHLY = f"""
SELECT provider, {MONTH_START} AS month_start, sum(cells.amount) AS amount, count(*) AS n_cells,
       count(DISTINCT sheet_id) AS n_sheets, max(cells.amount) AS largest
FROM ({PROVIDER_AMOUNTS}) cells GROUP BY ALL
"""

SHEET_VERSION_CHANGES = f"""
WITH steps AS MATERIALIZED (
    SELECT sheet_id, export_id, previous_export_id
    FROM ({VALID_EXPORTS}) WHERE previous_export_id IS NOT NULL
), cells AS MATERIALIZED (
    SELECT export_id AS source_id, date_label, column_name, amount
    FROM (
        SELECT * FROM ({SHEET_ROWS_CLEAN}) WHERE date_label IS NOT NULL
        QUALIFY row_no = max(row_no) OVER (PARTITION BY export_id, date_label)
    ) UNPIVOT (amount FOR column_name IN ({", ".join(SHEET_AMOUNTS)}))
)
SELECT sheet_id, export_id, previous_export_id, date_label, column_name,
       earlier.amount AS old_value, later.amount AS new_value,
       CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared'
            ELSE 'changed' END AS change_type
FROM (SELECT * FROM steps JOIN cells ON source_id = previous_export_id) earlier
FULL JOIN (SELECT * FROM steps JOIN cells ON source_id = export_id) later
    USING (sheet_id, export_id, previous_export_id, date_label, column_name)
WHERE old_value IS DISTINCT FROM new_value
"""

SHEET_SYNC_OUTAGES = f"""
WITH checked AS MATERIALIZED (
    SELECT * EXCLUDE (csv_text), row_number() OVER sheet AS nth,
           count(*) FILTER (outcome = 'ok') OVER sheet AS valid_so_far
    FROM sheet_exports JOIN ({SHEET_LOAD_LOG}) USING (export_id, sheet_id)
    WINDOW sheet AS (PARTITION BY sheet_id ORDER BY fetched_at, export_id)
), spells AS (
    SELECT sheet_id, valid_so_far, arg_min(export_id, nth) AS first_export_id,
           min(fetched_at) AS started_at, count(*) AS n_failed, arg_max(outcome, nth) AS outcome,
           arg_max_null(bad_row_no, nth) AS bad_row_no, min(nth) AS first_nth
    FROM checked WHERE outcome != 'ok' GROUP BY sheet_id, valid_so_far
), changes AS (
    SELECT export_id, count(*) AS n FROM ({SHEET_VERSION_CHANGES}) GROUP BY export_id
)
SELECT spells.sheet_id, first_export_id, started_at, ending.fetched_at AS ended_at, n_failed,
       spells.outcome, spells.bad_row_no, served.export_id AS served_export_id,
       served.row_count AS served_rows,
       if(served.nth IS NULL OR ending.nth IS NULL, NULL, coalesce(n, 0)) AS stale_cells
FROM spells
LEFT JOIN checked served ON served.sheet_id = spells.sheet_id AND served.nth = first_nth - 1
LEFT JOIN checked ending ON ending.sheet_id = spells.sheet_id AND ending.nth = first_nth + n_failed
LEFT JOIN changes ON changes.export_id = ending.export_id
"""

FUNDED_VS_PAID_BALANCE = f"""
WITH placed AS (
    SELECT segment, ds, sum(amount) AS amount
    FROM ({PROVIDER_AMOUNTS}) JOIN segment_registry ON list_contains(sheet_columns, provider)
    WHERE ds BETWEEN DATE '2025-01-01' AND DATE '2026-02-01' GROUP BY ALL
)
SELECT segment, ds, coalesce(amount, 0) AS funded, coalesce(y, 0) AS paid,
       sum(funded - paid) OVER (PARTITION BY segment ORDER BY ds) AS balance
FROM placed FULL JOIN ({SEGMENT_DAILY_SERIES}) USING (segment, ds)
WHERE segment IN (SELECT segment FROM segment_registry)
"""
