"""Helpers for building small test inputs."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashtide.sources import schemas
from cashtide.sources.tables import create_literal_table

RUN_DATE = date(2026, 2, 2)


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def date_range(start: date, count: int, step: int = 1) -> list[date]:
    return [start + timedelta(step * n) for n in range(count)]


def parse_utc(timestamp: str | date) -> datetime:
    return datetime.fromisoformat(str(timestamp)).replace(tzinfo=timezone.utc)


def cents(amount: float | str | None) -> Decimal | None:
    return None if amount is None else Decimal(amount).quantize(Decimal("0.01"))


def make_cashout(
    txn_id: int, timestamp: str | date, amount: float | str | None, **overrides
) -> dict:
    """Build a cashout ledger row that the standard rules route to the zamp segment."""
    return {
        "id_transaction": txn_id,
        "id_wallet": 1,
        "dat_transaction": parse_utc(timestamp),
        "amt_transaction": None if amount is None else -cents(amount),
        "is_cashout": "1",
        "cod_provider": "ZAMP",
        "des_transaction_type": "SENT_TO_CRYPTO",
        "dat_posted": parse_utc(timestamp),
        **overrides,
    }


def make_sheet_export(
    export_id: int, sheet_id: int, body: str | None, **overrides
) -> dict:
    """Build a successful sheet export row. Consecutive export IDs are fetched one hour apart."""
    return {
        "export_id": export_id,
        "sheet_id": sheet_id,
        "fetched_at": parse_utc("2026-01-01") + timedelta(hours=export_id),
        "http_status": 200,
        "csv_text": None if body is None else f'marker,"\nmarker\n{body}',
        **overrides,
    }


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    columns = StructType.fromDDL(schema).fieldNames()
    return create_literal_table(
        spark, [dict(zip(columns, row)) for row in rows], schema
    )


def table(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return create_literal_table(spark, rows, schemas.TABLES[table_name])


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> str:
    """Write rows to a single Parquet file using the schema of the given input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(schemas.TABLES[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)
