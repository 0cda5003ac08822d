"""Read the transaction ledger from a Parquet folder, archive, catalog table or SQL warehouse."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, regexp_extract

from cashtide.settings import Period
from cashtide.sources import schemas
from cashtide.sources.stored import StoredTable
from cashtide.sources.tables import CATALOG_PREFIX, conform_to_schema, read_source

# The ledger columns required for forecasting. IDs and posting timestamps are optional.
FORECAST_COLUMNS = (
    "dat_transaction",
    "amt_transaction",
    "is_cashout",
    *schemas.ROUTING_CODES,
)

# The archive's partition column (UTC month of ``dat_transaction``) and its value for null
# timestamps. Any ledger with this column is assumed to be partitioned the same way.
LEDGER_MONTH = "ledger_month"
UNDATED = "undated"

_MONTH_PARTITIONING = {LEDGER_MONTH: "%Y-%m"}
_DATE_FORMAT_CODES = ("%Y", "%m", "%d")


@dataclass(frozen=True)
class WarehouseTable:
    """A ledger table read over JDBC. ``properties`` holds credentials and extra reader options."""

    url: str = field(repr=False)
    table: str
    connections: int = 16
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, period: Period) -> dict[str, str]:
        """Return JDBC options to read the period in parallel, one time range per connection."""
        return {
            "url": self.url,
            "dbtable": self.table,
            "partitionColumn": "dat_transaction",
            "lowerBound": f"{period.start} 00:00:00",
            "upperBound": f"{period.run_date} 00:00:00",
            "numPartitions": str(self.connections),
            "fetchsize": "10000",
            **self.properties,
        }


@dataclass(frozen=True)
class PartitionedLedger:
    """A Parquet path or ``table:NAME`` partitioned by the UTC date of ``dat_transaction``.

    ``columns`` maps each partition column to a pattern of %Y, %m and %d in any order, such as
    ``{"year": "%Y", "month": "%m"}`` or ``{"day": "%d-%m-%Y"}``. Partition values may be numbers,
    dates or strings, with or without leading zeros. Partitions that do not match are not pruned.
    """

    source: str
    columns: Mapping[str, str]

    def __post_init__(self) -> None:
        codes = {
            code
            for pattern in self.columns.values()
            for code in _extract_format_codes(pattern)
        }
        if codes != set(_DATE_FORMAT_CODES[: len(codes) or 1]):
            raise ValueError(
                "partitions must go by %Y, by %Y and %m, or by %Y, %m and %d"
            )


LedgerSource = str | WarehouseTable | PartitionedLedger


def read_ledger(
    spark: SparkSession,
    source: LedgerSource,
    period: Period,
    required_columns: Sequence[str] = FORECAST_COLUMNS,
    open_ended: bool = False,
) -> DataFrame:
    """Read the required ledger columns, cast to their declared types. Fails if any is missing.

    A string ``source`` is a Parquet path, an archive path or ``table:NAME``. Partitions outside the
    period are pruned, and other rows outside it may be dropped. ``open_ended`` removes the upper
    bound. Callers must apply exact filters, which Spark pushes down to every source type.
    """
    end_date = date.max if open_ended else period.run_date - timedelta(1)
    df = _open(spark, source, period, (period.start, end_date))
    if ("dat_transaction", "timestamp_ntz") in df.dtypes:
        # Filter before the timestamps are cast, since the cast blocks predicate pushdown.
        df = df.filter(f"dat_transaction >= TIMESTAMP_NTZ '{period.start}'")
        if not open_ended:
            df = df.filter(f"dat_transaction < TIMESTAMP_NTZ '{period.run_date}'")
    return conform_to_schema(
        df, schemas.LEDGER, f"the ledger {source}", required_columns
    )


def read_full_ledger(
    spark: SparkSession, source: LedgerSource, period: Period
) -> DataFrame:
    """Read all rows, casting the declared columns and leaving any others unchanged.

    The period only sets the partition bounds for JDBC reads.
    """
    df = _open(spark, source, period)
    return conform_to_schema(
        df, schemas.LEDGER, f"the ledger {source}", keep_others=True
    )


def _open(
    spark: SparkSession,
    source: LedgerSource,
    period: Period,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Read the raw source, pruning partitions to the inclusive ``date_range`` if given."""
    if isinstance(source, WarehouseTable):
        return spark.read.format("jdbc").options(**source.reader_options(period)).load()
    if isinstance(source, PartitionedLedger):
        df, partition_formats = read_source(spark, source.source), source.columns
    else:
        df = _read_path_or_table(spark, str(source), date_range)
        partition_formats = (
            _MONTH_PARTITIONING if (LEDGER_MONTH, "string") in df.dtypes else {}
        )
    if missing := [name for name in partition_formats if name not in df.columns]:
        raise ValueError(
            f"the ledger {source} lacks the needed columns: {', '.join(missing)}"
        )
    return (
        df.filter(_build_partition_filter(partition_formats, *date_range))
        if date_range and partition_formats
        else df
    )


def _read_path_or_table(
    spark: SparkSession, source: str, date_range: tuple[date, date] | None
) -> DataFrame:
    """Read a path or table, without listing archive partitions outside ``date_range``."""
    if (
        source.startswith(CATALOG_PREFIX)
        or not (archive := StoredTable(spark, source)).exists()
    ):
        return read_source(spark, source)
    if date_range is None:
        return archive.read()
    start_month, end_month = (f"{day:%Y-%m}" for day in date_range)
    return archive.read_partitions(
        LEDGER_MONTH, lambda month: start_month <= month <= end_month
    )


def _build_partition_filter(
    partition_formats: Mapping[str, str], start_date: date, end_date: date
) -> Column:
    """Match partitions that may overlap the range, comparing dates numerically, not as strings."""
    date_parts, is_unparseable = {}, lit(False)
    for name, pattern in partition_formats.items():
        value = col(name).cast("string")
        regex = _date_pattern_to_regex(pattern)
        is_unparseable |= ~value.rlike(regex) & (value != UNDATED)
        for group, code in enumerate(_extract_format_codes(pattern), start=1):
            date_parts[code] = regexp_extract(value, regex, group).try_cast("int")
    codes = _DATE_FORMAT_CODES[: len(date_parts)]
    lower_bound, upper_bound = (
        [int(day.strftime(code)) for code in codes] for day in (start_date, end_date)
    )
    return is_unparseable | array(*map(date_parts.get, codes)).between(
        lit(lower_bound), lit(upper_bound)
    )


def _extract_format_codes(pattern: str) -> list[str]:
    return re.findall("%.", pattern)


def _date_pattern_to_regex(pattern: str) -> str:
    """Build a regex with one group per format code. Adjacent codes make zero padding mandatory."""
    month_day_regex = "([0-9]{2})" if re.search("%.%", pattern) else "([0-9]{1,2})"
    return (
        "^"
        + re.sub("%[md]", month_day_regex, re.escape(pattern)).replace(
            "%Y", "([0-9]{4})"
        )
        + "$"
    )
