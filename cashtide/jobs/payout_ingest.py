"""Ingest CSV payout exports into a typed table and quarantine malformed records."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    format_string,
    isnull,
    min_by,
    struct,
    when,
)

from cashtide.operators import payouts
from cashtide.sources.csv_records import CsvFolder
from cashtide.sources.payout_files import read_payout_files
from cashtide.sources.stored import StagedWrite, StoredTable
from cashtide.sources.workspace import stage

logger = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    payouts: StoredTable
    quarantine: StoredTable


def ingest_payouts(lines: DataFrame, output: str) -> IngestResult:
    """Parse numbered lines and overwrite ``<output>/payouts`` and ``<output>/quarantine``.

    Lines are parsed only once. The quarantine is written first so that a line is never missing
    from both tables.
    """
    return _write_ingest_tables(
        stage(payouts.parse_lines(lines), "parsed-lines"), output
    )


def ingest_payout_files(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    extra_columns: Mapping[str, str] | None = None,
    multiline: bool = True,
    encoding: str = "utf-8",
) -> IngestResult:
    """Like ``ingest_payouts``, but read files of any size, allowing multiline quoted fields.

    ``extra_columns`` maps additional column names to types; their values are not trimmed.
    Each row includes its source file and line range, and rejected rows include a ``reason``.
    Payouts are written once, and only the rejected records are read back.

    Neither table is updated unless the records account for every input line. The payout table's
    metadata holds the total number of ``lines`` and how many were ``headers`` or ``empty``.
    """
    files = CsvFolder(spark, csv_folder, multiline, encoding=encoding)
    observation = Observation()
    line_count = expr("last_line - line_no + 1")
    records = read_payout_files(files, list(extra_columns or ())).observe(
        observation,
        F.sum(line_count).alias("lines"),
        F.sum(when(expr("line_no = header_line"), line_count)).alias("headers"),
        count_if(col("line_text") == "").alias("empty"),
    )
    parsed = payouts.parse_lines(records, extra_columns)
    staged_write = _get_payout_table(spark, output).draft(
        parsed, isnull("rejected_text")
    )
    metadata = {name: count or 0 for name, count in observation.get.items()}
    if metadata["lines"] != files.n_lines:
        raise RuntimeError(
            f"read {metadata['lines']} of the {files.n_lines} lines in {csv_folder}"
        )
    return _write_ingest_tables(staged_write.others, output, metadata, staged_write)


def quarantine_records(rejected: DataFrame, output: str) -> StoredTable:
    """Overwrite ``<output>/quarantine``, store the row count as metadata and warn if nonzero."""
    table = StoredTable(rejected.sparkSession, f"{output}/quarantine")
    observation = Observation()
    location = format_string("%s, line %d", "file_id", "line_no")
    first_location = min_by(location, struct("file_id", "line_no")).alias("first")
    observed = rejected.observe(
        observation, F.count("*").alias("rejected"), first_location
    )
    table.replace(observed, verify=lambda _: observation.get)
    if observation.get["rejected"]:
        message = "set aside %d unreadable records in %s; the first is %s"
        logger.warning(
            message, observation.get["rejected"], table.path, observation.get["first"]
        )
    return table


def _write_ingest_tables(
    parsed: DataFrame,
    output: str,
    metadata: Mapping | None = None,
    staged_write: StagedWrite | None = None,
) -> IngestResult:
    """Write both tables. With a ``staged_write``, ``parsed`` only needs the rejected records."""
    quarantine = quarantine_records(payouts.rejected(parsed), output)
    table = _get_payout_table(parsed.sparkSession, output)
    valid_records = payouts.filter_valid_records(parsed)
    if staged_write:
        return IngestResult(
            table.adopt(staged_write, valid_records.columns, metadata), quarantine
        )
    return IngestResult(table.replace(valid_records, metadata), quarantine)


def _get_payout_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/payouts")
