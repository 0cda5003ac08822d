"""Reference DuckDB SQL for ingesting CSV payout exports, assuming a UTC session time zone."""

from cashtide.plans.ledger_sql import MONTH_EDGE

FIELD = r'(?:"(?:[^"]|"")*"|[^",]*)'
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

IS_WELL_QUOTED = f"regexp_full_match(record, '{FIELD}(,{FIELD})*')"

UNQUOTED_FIELDS = f"""
    [if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)
     FOR raw IN regexp_extract_all(record || ',', '({FIELD}),', 1)]
"""

PAYOUT_CSV_INGEST = rf"""
WITH lines AS (
    SELECT file_id, line_no, line_text AS record, {UNQUOTED_FIELDS} AS fields,
           {IS_WELL_QUOTED} AND len(fields) = 5 AS is_ok
    FROM payout_csv_lines WHERE line_no != 1 AND line_text != ''
), texts AS (
    SELECT *, if(is_ok, [nullif(nullif(trim(x, ' ' || chr(9)), ''), 'NA') FOR x IN fields], []) AS f
    FROM lines
)
SELECT file_id, line_no, if(is_ok, 'ok', 'rejected') AS status,
       CASE WHEN f[1] >= '0001'
                 AND strftime(TRY_CAST(f[1] AS timestamp), '%Y-%m-%d %H:%M:%S') = f[1]
            THEN TRY_CAST(f[1] AS timestamptz) END AS dat_transaction,
       CASE WHEN regexp_full_match(f[2], '{NUMBER}')
            THEN TRY_CAST(f[2] AS decimal(18,2)) END AS amount_trx,
       f[3] AS cod_provider, f[4] AS des_dest_ent_country, f[5] AS des_transaction_type
FROM texts
"""

PROVIDER_COUNTRY_DAILY = f"""
SELECT CAST(dat_transaction AS date) AS ds, cod_provider, des_dest_ent_country,
       coalesce(sum(amount_trx), 0) AS y, count(*) AS num_transacciones
FROM ({PAYOUT_CSV_INGEST}) WHERE des_transaction_type IN ('SENT_TO_BANK', 'SENT_TO_CRYPTO')
GROUP BY ALL
"""

CORRIDOR_DAILY_SERIES = f"""
SELECT ds, sum(y) AS y, {MONTH_EDGE} AS fin_mes
FROM ({PROVIDER_COUNTRY_DAILY})
WHERE ds IS NOT NULL AND cod_provider IN ('MANUAL', 'BAMBOO', 'COBRE')
  AND des_dest_ent_country = 'COLOMBIA'
GROUP BY ALL
"""
