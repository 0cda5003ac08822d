"""DuckDB SQL equivalents of the ledger queries, for the default period and a UTC session."""

CODES = """cod_provider, des_dest_ent_country, des_transaction_type, des_pay_flow,
    cod_dest_acc_currency"""

MONTH_EDGE = "CAST(day(ds) <= 3 OR day(ds) >= day(last_day(ds)) - 2 AS int)"

MONTH_START = "CAST(date_trunc('month', ds) AS date)"

RULE_MATCHES = """
    (providers IS NULL OR list_contains(providers, cod_provider))
    AND (transaction_types IS NULL OR list_contains(transaction_types, des_transaction_type))
    AND (countries IS NULL OR list_contains(countries, des_dest_ent_country))
    AND (pay_flows IS NULL OR list_contains(pay_flows, des_pay_flow))
    AND (currencies IS NULL OR list_contains(currencies, cod_dest_acc_currency))
    AND NOT coalesce(des_dest_ent_country = except_country
                     AND cod_dest_acc_currency = except_currency, false)
"""

OPEN_ENDED_CASHOUTS = """
SELECT *, CAST(dat_transaction AS date) AS ds, -amt_transaction AS amount_trx
FROM wallet_transactions
WHERE is_cashout = '1' AND CAST(dat_transaction AS date) >= DATE '2025-01-01'
"""

CASHOUTS = f"SELECT * FROM ({OPEN_ENDED_CASHOUTS}) WHERE ds < DATE '2026-02-02'"

OPEN_ENDED_MATCHES = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS nth FROM ({OPEN_ENDED_CASHOUTS})),
hits AS (
    SELECT nth, list(rule_id) AS hit_rules, list_sort(list(DISTINCT segment)) AS hit_segments
    FROM numbered JOIN segment_rules ON {RULE_MATCHES} GROUP BY nth
)
SELECT numbered.*, coalesce(hit_rules, []) AS rule_ids, coalesce(hit_segments, []) AS segments
FROM numbered LEFT JOIN hits USING (nth)
"""

MATCHES = f"SELECT * FROM ({OPEN_ENDED_MATCHES}) WHERE ds < DATE '2026-02-02'"

ROUTED = f"SELECT *, unnest(segments) AS segment FROM ({MATCHES})"

WALLET_SERIES = f"""
SELECT id_wallet, segment, ds, coalesce(sum(amount_trx), 0) AS y
FROM ({ROUTED}) WHERE id_wallet IS NOT NULL GROUP BY ALL
"""

CASHOUT_EXTRACT = f"""
SELECT id_transaction, id_wallet, dat_transaction, ds, amount_trx, {CODES} FROM ({CASHOUTS})
"""

LEDGER_QUALITY_REPORT = """
SELECT CAST(dat_posted AS date) AS posted_ds,
       count(*) AS n_rows,
       count(*) - count(DISTINCT id_transaction) AS repeated_rows,
       count(*) - count(dat_transaction) AS no_time,
       count(*) - count(amt_transaction) AS no_amount,
       count(*) - count(*) FILTER (is_cashout IN ('0', '1')) AS odd_flag,
       count(*) FILTER (is_cashout = '1' AND amt_transaction > 0) AS reversals,
       count(*) FILTER (dat_posted > dat_transaction + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (dat_transaction > dat_posted) AS future_rows
FROM wallet_transactions GROUP BY ALL
"""

ROUTED_CASHOUTS = (
    f"SELECT id_transaction, id_wallet, segment, ds, amount_trx FROM ({ROUTED})"
)

SEGMENT_DAILY_SERIES = f"""
SELECT segment, ds, coalesce(sum(amount_trx), 0) AS y, count(*) AS n_rows, {MONTH_EDGE} AS fin_mes
FROM ({ROUTED}) GROUP BY ALL
"""

DAILY_SERIES_MERGE = f"""
SELECT segment, ds, coalesce(sum(amount_trx), 0) AS y, count(*) AS n_rows,
       min(load_no) AS first_load, max(load_no) AS last_load
FROM (
    SELECT *, CASE WHEN dat_posted < DATE '2026-01-01' THEN 1
                   WHEN dat_posted < DATE '2026-02-01' THEN 2 ELSE 3 END AS load_no
    FROM ({ROUTED})
) GROUP BY ALL
"""

LATE_POSTING_RESTATEMENTS = f"""
SELECT segment, ds,
       coalesce(sum(amount_trx) FILTER (posted_ds <= ds), 0) AS y_first,
       coalesce(sum(amount_trx), 0) AS y_final,
       count(*) FILTER (posted_ds > ds) AS late_rows,
       max(posted_ds) AS settled_ds
FROM (SELECT *, CAST(dat_posted AS date) AS posted_ds FROM ({ROUTED}))
GROUP BY ALL HAVING late_rows > 0
"""

UNROUTED_CASHOUTS = f"""
WITH unrouted AS MATERIALIZED (
    SELECT {CODES}, count(*) AS n_rows, coalesce(sum(amount_trx), 0) AS amount,
           min(ds) AS first_ds, max(ds) AS last_ds, min(nth) AS nth
    FROM ({MATCHES}) WHERE len(segments) = 0 GROUP BY ALL
), tidied AS (
    SELECT nth, translate(trim(COLUMNS('^(cod|des)_'), ' '),
                          'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    FROM unrouted
)
SELECT * EXCLUDE (nth),
       nth IN (SELECT nth FROM tidied JOIN segment_rules ON {RULE_MATCHES}) AS fixable
FROM unrouted
"""

SEGMENT_OVERLAP = f"""
SELECT {MONTH_START} AS month_start, segment AS segment_a, segment_b, count(*) AS n_rows,
       coalesce(sum(amount_trx), 0) AS amount
FROM (SELECT *, unnest(segments) AS segment_b FROM ({ROUTED}))
WHERE segment < segment_b GROUP BY ALL
"""

ROUTING_RECONCILIATION = f"""
SELECT ds, count(*) AS n_rows,
       coalesce(sum(amount), 0) AS ledger_amount,
       count(*) FILTER (n = 0) AS unrouted_rows,
       coalesce(sum(amount) FILTER (n = 0), 0) AS unrouted_amount,
       count(*) FILTER (n > 1) AS shared_rows,
       coalesce(sum(amount * (n - 1)) FILTER (n > 1), 0) AS extra_amount,
       coalesce(sum(amount * n), 0) AS segment_amount
FROM (
    SELECT ds, CAST(amount_trx AS decimal(28,2)) AS amount, CAST(len(segments) AS int) AS n
    FROM ({MATCHES})
) GROUP BY ds
"""

RULE_COVERAGE = f"""
SELECT rule_id, segment, count(ds) AS n_rows, coalesce(sum(amount_trx), 0) AS amount,
       count(*) FILTER (len(rule_ids) = 1) AS sole_rows,
       coalesce(sum(amount_trx) FILTER (len(rule_ids) = 1), 0) AS sole_amount,
       max(ds) AS last_ds
FROM segment_rules
LEFT JOIN (SELECT *, unnest(rule_ids) AS rule_id FROM ({MATCHES})) USING (rule_id)
GROUP BY ALL
"""

ROUTING_CHANGE_IMPACT = f"""
WITH tested AS (
    SELECT *, list_distinct([
        if(des_transaction_type = 'SENT_TO_BANK' AND amount_trx >= 2000, 'large_bank', NULL),
        if(amount_trx > 0 AND amount_trx < 500 AND cod_provider IS DISTINCT FROM 'MANUAL',
           'small_ticket', NULL),
        if(cod_provider = 'MANUAL' AND (des_dest_ent_country IS DISTINCT FROM 'GUATEMALA'
                                        OR cod_dest_acc_currency IS DISTINCT FROM 'GTQ'),
           'manual_desk', NULL),
        if(regexp_matches(des_transaction_type, '_(CRYPTO|CARD)$') OR isodow(ds) > 5,
           'always_on', NULL)
    ]) AS proposed
    FROM ({MATCHES})
)
SELECT present_segment, proposed_segment, count(*) AS n_rows,
       coalesce(sum(amount_trx), 0) AS amount, count(DISTINCT ds) AS observed_days
FROM tested,
     unnest(if(segments = [], [NULL], segments)) AS a(present_segment),
     unnest(if(proposed = [], [NULL], proposed)) AS b(proposed_segment)
WHERE len(segments) + len(proposed) > 0 GROUP BY ALL
"""

LEDGER_MONTH_ARCHIVE = """
SELECT coalesce(strftime(dat_transaction, '%Y-%m'), 'undated') AS ledger_month,
       count(*) AS n_rows, count(DISTINCT id_transaction) AS n_transactions,
       coalesce(sum(amt_transaction), 0) AS net_amount,
       count(*) FILTER (is_extracted) AS period_rows,
       coalesce(sum(-amt_transaction) FILTER (is_extracted), 0) AS period_amount
FROM (
    SELECT *, is_cashout = '1' AND dat_transaction >= DATE '2025-10-15'
              AND dat_transaction < DATE '2026-02-01' AS is_extracted
    FROM wallet_transactions
) GROUP BY ALL
"""
