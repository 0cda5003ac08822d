"""Token ids stored as Parquet list columns, laid out for selective reads::

    corpus/
        tokens/part-00000-....parquet    doc_id, part, offset, stop, token_ids, sorted by doc_id
        parts/part-00000-....parquet     one row per token file: part, part_start, part_stop

Token ids are dictionary or delta encoded. The other columns are delta encoded and sorted, so
readers can use row group statistics and page indexes to skip irrelevant pages, and can read counts
and positions without loading token ids. Offsets are relative to the start of each file, so the
text is encoded only once and token ids are never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from cashtide.llm.batches import Converter, list_array, with_batch_columns
from cashtide.llm.bpe import Encoder, Vocabulary, make_worker_encoder_factory
from cashtide.llm.frames import text_or_empty

ID_ENCODINGS = ("dictionary", "delta")

_TOKEN_FIELDS = "offset bigint, stop bigint, token_ids array<int>"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout settings for token files. A page is the smallest unit a reader can fetch.

    If ``files`` is not set, Spark's shuffle settings determine the file sizes.
    """

    id_encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    files: int | None = None

    def __post_init__(self) -> None:
        if self.id_encoding not in ID_ENCODINGS:
            raise ValueError(f"the id encoding must be one of {ID_ENCODINGS}")

    def writer_options(self) -> dict:
        """Return Parquet writer options. V2 pages delta encode non-dictionary integer columns."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.id_encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reads and writes a tokenised corpus stored in a directory."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        end_id: int,
        layout: TokenFileLayout = TokenFileLayout(),
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "TokenFiles":
        """Tokenise each document in full, append ``end_id`` and write to a new directory.

        Null or empty text is encoded as just ``end_id``. Null document ids sort first. Rows with
        duplicate ids are all kept, ordered by text hash. Other columns are ignored, and empty input
        produces files with no rows. The corpus cannot be read until the write completes.
        """
        texts_df = documents.select(
            col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
        )
        sort_keys = [col("doc_id"), xxhash64("text")]
        partition_args = [layout.files] if layout.files else []
        sorted_df = texts_df.repartitionByRange(
            *partition_args, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        encoder_factory = make_worker_encoder_factory(self.spark, vocabulary)
        tokens_df = with_batch_columns(
            sorted_df,
            col("text"),
            _TOKEN_FIELDS,
            lambda: _make_file_encoder(encoder_factory(), end_id),
        ).select(
            "doc_id", spark_partition_id().alias("part"), "offset", "stop", "token_ids"
        )
        tokens_df.write.options(**layout.writer_options()).parquet(
            f"{self.path}/tokens"
        )

        # The unpartitioned window is safe because its input has only one row per file.
        sizes_df = self._tokens().groupBy("part").agg(F.max("stop").alias("size"))
        part_stop = F.sum("size").over(Window.orderBy("part"))
        part_start = part_stop - col("size")
        parts_df = sizes_df.select(
            "part", part_start.alias("part_start"), part_stop.alias("part_stop")
        )
        parts_df.write.parquet(f"{self.path}/parts")
        return self

    def read(self) -> DataFrame:
        """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` are pushed down to the page indexes, and ``token_ids`` is read only
        when selected.
        """
        return _with_token_positions(self._tokens(), self._parts())

    def read_span(self, start: int, stop: int) -> DataFrame:
        """Read the tokens at corpus positions ``[start, stop)``, one row per document.

        The schema matches ``read``. The first and last documents are trimmed to the span.
        """
        parts_df = self._parts().filter(
            (col("part_stop") > start) & (col("part_start") < stop)
        )
        part_info = struct("part", "part_start")
        first, last = parts_df.agg(F.min(part_info), F.max(part_info)).first()
        if first is None or stop <= start:
            return self.read().limit(0)
        part = col("part")
        tokens_df = self._tokens().filter(
            part.between(first.part, last.part)
            & ((part > first.part) | (col("stop") > start - first.part_start))
            & ((part < last.part) | (col("offset") < stop - last.part_start))
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            length.cast("int"),
        )
        return _with_token_positions(tokens_df, parts_df).select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("token_ids"),
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/tokens")

    def _parts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/parts")


def _with_token_positions(tokens_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    return tokens_df.join(parts_df, "part").select(
        "doc_id",
        (col("part_start") + col("offset")).alias("start"),
        (col("stop") - col("offset")).alias("n_tokens"),
        "token_ids",
    )


def _make_file_encoder(encoder: Encoder, end_id: int) -> Converter:
    tokens_written = 0

    def encode_batch(texts: pa.Array) -> list:
        nonlocal tokens_written
        tokens = encoder(texts)
        ids = np.insert(tokens.ids, tokens.bounds[1:], end_id)
        batch_offsets = tokens.bounds + np.arange(len(texts) + 1)
        file_offsets = tokens_written + batch_offsets
        tokens_written += len(ids)
        return [file_offsets[:-1], file_offsets[1:], list_array(ids, batch_offsets)]

    return encode_batch
