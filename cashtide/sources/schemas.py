"""The declared schema of every input table."""

LEDGER = """
    id_transaction bigint, id_wallet bigint, dat_transaction timestamp_ltz,
    amt_transaction decimal(18,2), is_cashout string, cod_provider string,
    des_dest_ent_country string, des_transaction_type string, des_pay_flow string,
    cod_dest_acc_currency string, dat_posted timestamp_ltz
"""

# The ledger columns that determine which segments fund a cash-out.
ROUTING_CODES = (
    "cod_provider",
    "des_dest_ent_country",
    "des_transaction_type",
    "des_pay_flow",
    "cod_dest_acc_currency",
)

PAYOUT_LINES = "file_id bigint, line_no bigint, line_text string"

# The header of a CSV payout export.
PAYOUT_HEADER = (
    "dat_transaction",
    "amount_trx",
    "cod_provider",
    "des_dest_ent_country",
    "des_transaction_type",
)

SHEET_EXPORTS = """
    export_id bigint, sheet_id bigint, fetched_at timestamp_ltz, http_status int, csv_text string
"""

# Maps funding sheet headers to column names.
SHEET_HEADERS = {
    "Date/Platform": "date_label",
    "Total": "total",
    "Bamboo CO": "bamboo_co",
    "Bamboo BR": "bamboo_br",
    "Zamp/Killb": "zamp_killb",
    "Dlocal": "dlocal",
    "Local Payment": "local_payment",
    "Monnet Payment": "monnet_payment",
    "Paysend": "paysend",
    "Thunes": "thunes",
    "Rapyd": "rapyd",
    "Payoneer": "payoneer",
    "Convera": "convera",
    "Wise": "wise",
    "More": "more",
    "Bamboo PE + UR": "bamboo_pe_ur",
    "ZAMP KBI": "zamp_kbi",
    "AstroPay": "astropay",
    "Bamboo MX": "bamboo_mx",
    "Bamboo PE": "bamboo_pe",
    "BVNK": "bvnk",
    "Transfermate": "transfermate",
    "Cobre": "cobre",
    "BVNK Stablecoin": "bvnk_stablecoin",
    "Tapi": "tapi",
    "Zinli": "zinli",
    "DePayments (PIX)": "depayments_pix",
}
SHEET_COLUMNS = tuple(SHEET_HEADERS.values())
SHEET_AMOUNTS = SHEET_COLUMNS[1:]
SHEET_PROVIDERS = SHEET_COLUMNS[2:]

FUNDING_ROWS = "id bigint, sheet_id bigint, date_label string, " + ", ".join(
    f"{name} double" for name in SHEET_AMOUNTS
)

SEGMENT_REGISTRY = """
    segment string, report_order int, display_name string, holiday_countries array<string>,
    sheet_columns array<string>
"""

SEGMENT_RULES = """
    rule_id bigint, segment string, providers array<string>, transaction_types array<string>,
    countries array<string>, pay_flows array<string>, currencies array<string>,
    except_country string, except_currency string
"""

HOLIDAY_CALENDAR = "country string, ds date, holiday string"

HOLIDAY_RULES = """
    rule_id bigint, country string, holiday string, scope string, anchor string, month int, day int,
    offset_days int, weekday int, observance string, first_year int, last_year int
"""

FORECAST_RUNS = "run_id bigint, id_wallet bigint, segment string, run_date date"

FORECAST_POINTS = """
    run_id bigint, ds date, yhat decimal(18,2), yhat_lower decimal(18,2), yhat_upper decimal(18,2)
"""

# Fitted coefficients for one series, in units of the series' ``y_scale``.
COEFFICIENTS = """
    k double, m double, sigma double, edge_effect double,
    changepoints array<struct<t: double, delta: double>>, weekly array<double>,
    holidays array<struct<holiday: string, effect: double>>
"""

# Extra fields for models with regressors. Each regressor is standardized as (value - mean) / std.
FITTED_REGRESSORS = """
    regressors array<struct<name: string, coefficient: double, mean: double, std: double>>
"""

# Fit diagnostics. Residuals are in currency units; ``worst_ds`` is the earliest date with the
# largest residual.
FIT_HEALTH = """
    status string, error string, iterations int, rmse double, max_residual double, worst_ds date
"""

SAVED_MODELS = f"""
    model_id bigint, id_wallet bigint, segment string, holiday_country string, first_ds date,
    last_ds date, y_scale double, {COEFFICIENTS}
"""

TABLES = {
    "wallet_transactions": LEDGER,
    "payout_csv_lines": PAYOUT_LINES,
    "sheet_exports": SHEET_EXPORTS,
    "funding_rows": FUNDING_ROWS,
    "segment_registry": SEGMENT_REGISTRY,
    "segment_rules": SEGMENT_RULES,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "holiday_rules": HOLIDAY_RULES,
    "forecast_runs": FORECAST_RUNS,
    "forecast_points": FORECAST_POINTS,
    "saved_models": SAVED_MODELS,
}
