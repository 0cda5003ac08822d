"""Parsing of CSV payout exports into typed rows and corridor series."""

from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    split,
    struct,
    transform,
    when,
)

from cashtide.functions.columns import with_columns_no_pushdown
from cashtide.functions.dates import parse_utc_time, utc_day
from cashtide.functions.delimited import field_at, is_record, split_fields, unescape
from cashtide.functions.money import parse_cents
from cashtide.operators.features import pack_histories
from cashtide.operators.holidays import calendar_codes, destination_countries
from cashtide.operators.series import (
    daily_totals,
    filter_by_min_history,
    require_unique_days,
)
from cashtide.presets import BANK, CRYPTO, Corridor
from cashtide.settings import MIN_FIT_DAYS, ModelSettings
from cashtide.sources.schemas import PAYOUT_HEADER
from cashtide.sources.workspace import stage

PROVIDER_COUNTRY_KEYS = ("cod_provider", "des_dest_ent_country")
DESTINATION_KEYS = ("des_dest_ent_country",)
MISSING_VALUES = ("", "NA")

# Columns retained for rejected records. Only file records have ``last_line`` and ``reason``.
_REJECTION_COLUMNS = ("file_id", "line_no", "last_line", "reason", "rejected_text")


def parse_lines(
    lines: DataFrame, extra_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse data records into typed columns. Malformed ones get ``rejected_text`` and null values.

    A record is rejected for invalid quoting or a wrong field count. Unparseable values become null.
    Raw lines must have the five ``PAYOUT_HEADER`` columns in order. File records carry their field
    positions in ``places``, which can also locate ``extra_columns`` of the given types.
    """
    if conflicting_names := {name.lower() for name in extra_columns or ()} & {
        *_REJECTION_COLUMNS,
        *PAYOUT_HEADER,
    }:
        raise ValueError(
            f"an extra column cannot be named {', '.join(sorted(conflicting_names))}"
        )
    metadata_cols, positions = ["file_id", "line_no"], range(len(PAYOUT_HEADER))
    is_valid, has_valid_quoting = f"size(fields) = {len(positions)}", is_record(
        "line_text"
    )
    if "places" in lines.columns:
        metadata_cols, positions = [*metadata_cols, "last_line", "reason"], [
            f"places[{i}]" for i in positions
        ]
        is_valid, has_valid_quoting = "reason IS NULL", isnull("reason")
        lines = lines.filter("line_no > header_line")

    def build_field_expr(name: str, position: int | str) -> str:
        field = f"get(fields, {position})"
        return f"if({is_valid} AND {field} NOT IN {MISSING_VALUES}, {field}, NULL) AS {name}"

    def parse_extra_column(index: int, name: str) -> Column:
        field = nullif(field_at("line_text", get("places", index)), lit(""))
        return when(expr(is_valid), field).try_cast(extra_columns[name]).alias(name)

    rejected_text = f"if({is_valid}, NULL, make_valid_utf8(line_text)) AS rejected_text"
    extracted = _with_fields(lines, has_valid_quoting).select(
        *map(
            expr,
            [
                *metadata_cols,
                rejected_text,
                *map(build_field_expr, PAYOUT_HEADER, positions),
            ],
        ),
        *starmap(
            parse_extra_column, enumerate(extra_columns or (), start=len(positions))
        ),
    )
    return extracted.withColumns(
        {
            "dat_transaction": parse_utc_time("dat_transaction"),
            "amount_trx": parse_cents("amount_trx"),
        }
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter("rejected_text IS NULL").drop("reason", "rejected_text")


def rejected(parsed: DataFrame) -> DataFrame:
    projected = parsed.select(
        [name for name in _REJECTION_COLUMNS if name in parsed.columns]
    )
    return projected.dropna(subset="rejected_text").withColumnRenamed(
        "rejected_text", "line_text"
    )


def parse_valid_payouts(lines: DataFrame) -> DataFrame:
    """Parse lines into typed rows, dropping malformed records."""
    return filter_valid_records(parse_lines(lines))


def _with_fields(lines: DataFrame, has_valid_quoting: Column) -> DataFrame:
    """Return the data lines with unquoted, trimmed ``fields`` (null if the quoting is invalid).

    Nearly all lines have no quotes or padding, so they take a fast path that just splits on commas.
    """
    line = col("line_text")
    is_plain = expr("""line_text NOT LIKE ALL (' %', '% ', '%, %', '% ,%', '%"%')
           AND NOT contains(line_text, char(9))""")
    cleaned_fields = transform(
        split_fields(line), lambda field: btrim(unescape(field), lit(" \t"))
    )
    fields = when(is_plain, split(line, ",")).when(has_valid_quoting, cleaned_fields)
    data_lines = lines.filter("line_no IS DISTINCT FROM 1 AND line_text != ''")
    return with_columns_no_pushdown(data_lines, fields=fields)


def _is_bank_or_crypto() -> Column:
    return col("des_transaction_type").isin(BANK, CRYPTO)


def _filter_bank_and_crypto_payouts(payouts: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        payouts.filter(_is_bank_or_crypto()), ds=utc_day("dat_transaction")
    )


def provider_country_totals(payouts: DataFrame) -> DataFrame:
    """Aggregate bank and crypto payouts by day, provider and country, keeping groups with null keys."""
    daily = daily_totals(
        _filter_bank_and_crypto_payouts(payouts), PROVIDER_COUNTRY_KEYS
    )
    return daily.selectExpr(
        "ds", *PROVIDER_COUNTRY_KEYS, "y", "n_rows AS num_transacciones"
    )


def _daily_totals_for_non_null_keys(
    payouts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return daily_totals(
        _filter_bank_and_crypto_payouts(payouts).dropna(subset=[*keys, "ds"]), keys
    )


def _totals_to_series(
    totals: DataFrame, keys: Sequence[str], holiday_country: str | None
) -> DataFrame:
    if holiday_country is None:
        countries = destination_countries("des_dest_ent_country")
    else:
        countries = calendar_codes(lit([holiday_country]))
    return require_unique_days(totals, keys).withColumn("countries", countries)


def provider_country_series(payouts: DataFrame) -> DataFrame:
    """Build one series per non-null ``PROVIDER_COUNTRY_KEYS`` pair, with the destination's holidays."""
    return _totals_to_series(
        _daily_totals_for_non_null_keys(payouts, PROVIDER_COUNTRY_KEYS),
        PROVIDER_COUNTRY_KEYS,
        None,
    )


def _contains_corridor_country(corridor: Corridor) -> Column:
    return col("line_text").contains(corridor.country.replace('"', '""'))


def _is_in_corridor(corridor: Corridor) -> Column:
    matches_destination = col("des_dest_ent_country") == corridor.country
    return col("cod_provider").isin(*corridor.providers) & matches_destination


def corridor_series(lines: DataFrame, corridor: Corridor) -> DataFrame:
    """Build a corridor's series from raw lines, keyed by ``DESTINATION_KEYS`` and with its holidays.

    Lines that do not contain the corridor's country are filtered out before parsing.
    """
    payouts = parse_valid_payouts(
        lines.filter(_contains_corridor_country(corridor))
    ).filter(_is_in_corridor(corridor))
    return _totals_to_series(
        _daily_totals_for_non_null_keys(payouts, DESTINATION_KEYS),
        DESTINATION_KEYS,
        corridor.holiday_country,
    )


def corridor_series_and_rejected(
    records: DataFrame, corridor: Corridor
) -> tuple[DataFrame, DataFrame]:
    """Return the ``corridor_series`` and all ``rejected`` records in one pass over file records.

    Malformed records cannot be attributed to a corridor, so all of them are reported.
    """
    is_rejected = isnotnull("reason")
    parsed = parse_lines(
        records.filter(_contains_corridor_country(corridor) | is_rejected)
    )
    matched_or_rejected = with_columns_no_pushdown(
        parsed.filter(is_rejected | (_is_in_corridor(corridor) & _is_bank_or_crypto())),
        ds=utc_day("dat_transaction"),
        rejection=when(is_rejected, struct(*_REJECTION_COLUMNS)),
    )
    totals = stage(
        daily_totals(matched_or_rejected, [*DESTINATION_KEYS, "rejection"]),
        "corridor-totals",
    )
    valid_totals = totals.dropna(subset="ds").drop("rejection")
    series = _totals_to_series(valid_totals, DESTINATION_KEYS, corridor.holiday_country)
    return series, rejected(totals.select("rejection.*"))


def build_corridor_history(
    series: DataFrame, calendar: DataFrame, model: ModelSettings
) -> DataFrame:
    """Pack a corridor's series for fitting, requiring only ``MIN_FIT_DAYS`` of history."""
    eligible_series = filter_by_min_history(series, DESTINATION_KEYS, MIN_FIT_DAYS)
    return pack_histories(
        eligible_series, DESTINATION_KEYS, calendar, model.regressors, more=["n_rows"]
    )
