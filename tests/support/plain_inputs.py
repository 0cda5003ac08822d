"""Load time series and holidays from a data directory into dictionaries using DuckDB."""

from collections import defaultdict

from cashtide.plans import corridors_sql, ledger_sql, models_sql
from tests.support.compare import run_sql
from tests.support.plain_model import Holidays, Series


def load_series_by_key(data_dir: str, sql: str, *keys: str) -> dict[tuple, Series]:
    series = defaultdict(dict)
    for row in run_sql(data_dir, sql):
        series[tuple(row[key] for key in keys)][row["ds"]] = float(row["y"])
    return dict(series)


def _filter_registered_segments(sql: str) -> str:
    return f"SELECT * FROM ({sql}) SEMI JOIN segment_registry USING (segment)"


def segment_series(
    data_dir: str, sql: str = ledger_sql.SEGMENT_DAILY_SERIES
) -> dict[str, Series]:
    return {
        segment: series
        for (segment,), series in load_series_by_key(
            data_dir, _filter_registered_segments(sql), "segment"
        ).items()
    }


def wallet_series(data_dir: str) -> dict[tuple, Series]:
    return load_series_by_key(
        data_dir,
        _filter_registered_segments(ledger_sql.WALLET_SERIES),
        "id_wallet",
        "segment",
    )


def load_colombia_series(data_dir: str) -> Series:
    return load_series_by_key(data_dir, corridors_sql.CORRIDOR_DAILY_SERIES)[()]


def _load_holidays_by_key(data_dir: str, sql: str, key: str) -> dict[str, Holidays]:
    holidays = defaultdict(dict)
    for row in run_sql(data_dir, sql):
        holidays[row[key]].setdefault(row["ds"], set()).add(row["holiday"])
    return holidays


def load_segment_holidays(
    data_dir: str, condition: str = "in_effect"
) -> dict[str, Holidays]:
    sql = f"SELECT * FROM ({models_sql.SEGMENT_HOLIDAYS}) WHERE {condition}"
    return _load_holidays_by_key(data_dir, sql, "segment")


def load_country_holidays(data_dir: str) -> dict[str, Holidays]:
    return _load_holidays_by_key(data_dir, "SELECT * FROM holiday_calendar", "country")
