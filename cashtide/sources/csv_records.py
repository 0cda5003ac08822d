"""Read complete CSV records from file splits, including quoted fields that span multiple lines.

A task cannot tell whether its split starts inside a quoted field. The first pass therefore
summarizes the quote state of each chunk of lines, and a prefix scan over the summaries determines
each chunk's line numbers and whether it continues a record. The second pass produces the records.
Only chunks with multiline records are shuffled, and never by file, so a large file still uses one
task per split.

With quote counting alone, one stray quote could consume the rest of the file. Instead, a line
starts a multiline record only if that record is correctly quoted. Otherwise it becomes a
single-line record for the caller to reject, and parsing resumes on the next line.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    octet_length,
    raise_error,
    shiftright,
    sort_array,
    struct,
    when,
)

from cashtide.functions.columns import with_columns_no_pushdown
from cashtide.functions.delimited import CLOSES, OPENS, classify_line_quoting
from cashtide.functions.text import decode_text
from cashtide.sources.tables import create_literal_table
from cashtide.sources.workspace import stage

# A chunk is up to about a million lines of one split, since a compressed file is a single split.
CHUNK_BITS = 20
# Broadcast the chunk summaries up to this size; above it, fall back to a shuffle join.
BROADCAST_BYTES = 256 << 20

_PLACE = ["file_id", "split_start", "block"]
_EITHER = OPENS | CLOSES


class CsvFolder:
    """Reader for a folder of plain or compressed CSV files. The constructor runs the first pass.

    Lines end in LF or CRLF. The first ``skip_lines`` lines of each file are skipped regardless of
    content. Without ``multiline``, every line is a record. ``encoding`` must be UTF-8 or a
    single-byte encoding such as windows-1252. Files are opened only on executors.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        multiline: bool = True,
        delimiters: Sequence[str] = (",",),
        skip_lines: int = 0,
        names: str = "*",
        encoding: str = "utf-8",
    ):
        quote_role = (
            classify_line_quoting("line", delimiters)
            if multiline
            else lit(None).cast("int")
        )
        lines = _lines(spark, folder, names).withColumn(
            "line", decode_text("line", encoding)
        )
        self._lines = lines.withColumn("role", quote_role)
        self._skip_lines = skip_lines
        metrics = Observation()
        chunks = _scan_chunks(self._lines, skip_lines).observe(
            metrics,
            F.sum("n_lines").alias("lines"),
            F.sum(when(col("spanning"), col("n_lines"))).alias("spanning"),
            F.sum(octet_length(concat("file_id", "header")) + 128).alias("bytes"),
        )
        self._chunks = stage(chunks, "csv-chunks")
        self.n_lines, self._spanning_lines, self._bytes = (
            metrics.get[name] or 0 for name in ("lines", "spanning", "bytes")
        )
        if self._spanning_lines and not skip_lines:
            self._complete_headers()

    def headers(self) -> DataFrame:
        """Return the first non-empty record per ``file_id`` as ``header``, with ``header_line``.

        Files that contain only empty lines are omitted.
        """
        first_chunks = self._chunks.filter(
            "first_position + shift = 1 AND header IS NOT NULL"
        )
        return first_chunks.select("file_id", "header", "header_line")

    def records(self, **per_file: Column) -> DataFrame:
        """Return each record's ``file_id``, ``line_no``, ``last_line`` and ``line_text``.

        ``file_id`` is the file path, and line numbers are 1-based. Every line that is not skipped
        belongs to exactly one record, including headers and empty lines. Line endings within a
        record are preserved. ``per_file`` adds columns computed from ``headers``, not per line.
        """
        chunks = self._chunks.withColumns(per_file)
        record_dfs = []
        if self._spanning_lines < max(self.n_lines, 1):
            single_line_df = self._numbered(chunks, *per_file).filter("NOT spanning")
            record_dfs.append(single_line_df.withColumn("last_line", col("line_no")))
        if self._spanning_lines:
            assembled_df = _assemble_records(self._numbered(chunks).filter("spanning"))
            record_dfs.append(
                assembled_df.join(
                    self._sent(chunks, "chunk", "file_id", *per_file), "chunk"
                )
            )
        stripped_dfs = (
            with_columns_no_pushdown(df, line_text=_strip_carriage_return("line"))
            for df in record_dfs
        )
        columns = ["file_id", "line_no", "last_line", "line_text", *per_file]
        return reduce(DataFrame.union, (df.select(columns) for df in stripped_dfs))

    def _numbered(self, chunks: DataFrame, *more: str) -> DataFrame:
        """Number the lines and assign each to the ``chunk`` in which its record starts."""
        chunk_columns = [
            "first_position",
            "n_lines",
            "shift",
            "chunk",
            "opener",
            "carried",
            "spanning",
        ]
        lines = self._lines.join(
            self._sent(chunks, *_PLACE, *chunk_columns, *more), _PLACE, "left"
        )
        is_in_chunk = expr("position - first_position BETWEEN 0 AND n_lines - 1")
        file_changed_error = raise_error(
            concat("file_id", lit(" changed while it was being read"))
        )
        numbered_df = lines.withColumns(
            {
                "spanning": when(is_in_chunk, col("spanning")).otherwise(
                    file_changed_error
                ),
                "line_no": when(is_in_chunk, expr("position + shift")).otherwise(
                    file_changed_error
                ),
                "chunk": expr("if(position <= carried, opener, chunk)"),
            }
        )
        return numbered_df.filter(col("line_no") > self._skip_lines)

    def _sent(self, chunks: DataFrame, *columns: str) -> DataFrame:
        chunks = chunks.select(*columns)
        return broadcast(chunks) if self._bytes <= BROADCAST_BYTES else chunks

    def _complete_headers(self) -> None:
        """Read multiline headers in an extra pass, as the first pass keeps only their first line."""
        if (
            self.headers()
            .filter(classify_line_quoting("header").bitwiseAND(OPENS) > 0)
            .isEmpty()
        ):
            return
        full_headers = self.records(header_line=col("header_line")).filter(
            "line_no = header_line"
        )
        full_headers = full_headers.selectExpr("file_id", "line_text AS header")
        updated_chunks = self._chunks.drop("header").join(
            full_headers, "file_id", "left"
        )
        self._chunks = stage(updated_chunks, "csv-chunks")


def _lines(spark: SparkSession, folder: str, names: str) -> DataFrame:
    """Read the files as lines, with a ``position`` that is consecutive within each split.

    Spark sizes splits by the number of cores, which can change between passes, so the scan runs in
    a copy of the session with that number pinned. That session also allows smaller splits than
    usual, since parsing a megabyte costs far more than opening a file.
    """
    scan_session = spark.newSession()
    split_conf = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 1 << 20,
    }
    for key, value in (
        split_conf | spark.conf.getAll
    ).items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    text_df = scan_session.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=names
    )
    lines = text_df.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
        "value AS line",
    )
    caller_session_df = create_literal_table(
        spark, [], lines.schema.simpleString()
    ).union(lines)
    return caller_session_df.withColumn("block", shiftright("position", CHUNK_BITS))


def _scan_chunks(lines: DataFrame, skip_lines: int) -> DataFrame:
    """Return one summary row per chunk. Adding its ``shift`` to a position gives the line number.

    Lines up to and including position ``carried`` finish a record that starts in chunk ``opener``.
    """
    quote_marker = when(isnotnull("role"), struct("position", "role"))
    non_empty_position = expr("if(line IN ('', char(13)), NULL, position)")
    summaries = lines.groupBy(*_PLACE).agg(
        count("*").alias("n_lines"),
        F.min("position").alias("first_position"),
        F.min(non_empty_position).alias("first_filled"),
        min_by("line", non_empty_position).alias("first_text"),
        F.min(quote_marker).alias("first_mark"),
        F.max(when(col("role") != _EITHER, quote_marker)).alias("last_sure"),
        collect_list(when(col("role") == _EITHER, col("position"))).alias("unsure"),
        bit_or("role").alias("roles"),
    )
    window_spec = "PARTITION BY file_id ORDER BY split_start, block"
    full_file_window = (
        f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    last_unambiguous_line = "last_sure.position + shift"
    numbered_df = summaries.selectExpr(
        "*",
        f"sum(n_lines) OVER ({window_spec}) - n_lines + 1 - first_position AS shift",
        f"first(first_text) IGNORE NULLS OVER ({full_file_window}) AS header",
    ).selectExpr(
        "*",
        "unhex(md5(concat_ws(' ', file_id, split_start, block))) AS chunk",
        "first_mark.role",
        f"if({last_unambiguous_line} > {skip_lines}, last_sure.role, NULL) AS sure",
        f"size(filter(unsure, at -> at + shift > greatest({last_unambiguous_line}, {skip_lines}))) AS flips",
    )
    roles_with_next = (
        f"roles | coalesce(lead(role) IGNORE NULLS OVER ({window_spec}), 0)"
    )
    starts_multiline = f"roles & {OPENS} > 0 AND ({roles_with_next}) & {CLOSES} > 0"
    scanned_df = _with_record_start(numbered_df, window_spec, "chunk").selectExpr(
        *_PLACE,
        *("chunk", "n_lines", "first_position", "shift", "header", "opener"),
        f"min(first_filled + shift) OVER ({full_file_window}) AS header_line",
        "nvl2(opener, coalesce(first_mark.position, first_position + n_lines), NULL) AS carried",
        f"opener IS NOT NULL OR ({starts_multiline}) IS TRUE AS spanning",
    )
    return scanned_df.withColumn("header", _strip_carriage_return("header"))


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into records. All lines of a record must be assigned to its first chunk."""
    quote_state_df = lines.selectExpr(
        *("chunk", "line_no", "line", "role"),
        f"nullif(role, {_EITHER}) AS sure",
        f"int(role = {_EITHER}) AS flips",
    )
    scanned_df = _with_record_start(
        quote_state_df, "PARTITION BY chunk ORDER BY line_no", "line_no"
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    records = scanned_df.groupBy(
        "chunk", coalesce("opener", "line_no").alias("first_line")
    ).agg(
        F.max("line_no").alias("last_line"),
        array_join(sorted_lines.line, "\n").alias("line"),
    )
    return records.withColumnRenamed("first_line", "line_no")


def _with_record_start(rows: DataFrame, window_spec: str, key: str) -> DataFrame:
    """Add ``opener``, the ``key`` of the row that starts the record this row continues.

    This is a prefix scan over lines or chunks. An ambiguous line, which could either open or close
    a quoted field, toggles the quote state; any other line with a role sets it. Each input row has
    the ``role`` of its first line that has one, its last unambiguous role (``sure``), and the
    number of toggles after that (``flips``).
    """
    preceding_window = (
        f"({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    base_state = (
        f"last(int(sure = {OPENS}) - flipped) IGNORE NULLS OVER {preceding_window}"
    )
    in_quotes = f"(coalesce({base_state}, 0) + flipped) % 2 = 1"
    has_closing_quote = (
        f"coalesce(role, lead(role) IGNORE NULLS OVER ({window_spec})) & {CLOSES} > 0"
    )
    opener_key = f"last(nvl2(role, {key}, NULL)) IGNORE NULLS OVER {preceding_window}"
    toggle_counts_df = rows.selectExpr(
        "*", f"coalesce(sum(flips) OVER {preceding_window}, 0) AS flipped"
    )
    return toggle_counts_df.selectExpr(
        "*", f"if({in_quotes} AND {has_closing_quote}, {opener_key}, NULL) AS opener"
    )


def _strip_carriage_return(name: str) -> Column:
    """Strip a trailing CR. Slicing bytes is several times faster than counting characters."""
    without_last_byte = (
        f"string(substring(binary({name}), 1, octet_length({name}) - 1))"
    )
    return expr(f"if(endswith({name}, char(13)), {without_last_byte}, {name})")
