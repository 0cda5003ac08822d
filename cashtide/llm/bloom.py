"""A Bloom filter over any number of 64-bit hashes, bounded in size so it can be sent to tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, expr

MAX_BYTES = 32 << 20

_BITS_PER_KEY = 4096


@dataclass(frozen=True)
class BloomFilter:
    """Each key sets two bits in the word selected by its high bits. Has no false negatives."""

    words: np.ndarray

    @classmethod
    def of(
        cls, rows: DataFrame, column: str, max_bytes: int = MAX_BYTES
    ) -> "BloomFilter":
        keys = rows.select(col(column).alias("key")).dropna()
        n_words = max(1, min(keys.count() * _BITS_PER_KEY // 64, max_bytes // 8))
        mask_sql = "shiftleft(1L, CAST(key & 63 AS int)) | shiftleft(1L, CAST(key >> 6 & 63 AS int))"
        nonzero_words = keys.groupBy(expr(f"pmod(key >> 12, {n_words})")).agg(
            bit_or(expr(mask_sql))
        )
        indices, values = (
            column.to_numpy() for column in nonzero_words.toArrow().columns
        )
        words = np.zeros(n_words, np.int64)
        words[indices] = values
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        masks = (1 << (keys & 63)) | (1 << (keys >> 6 & 63))
        return self.words[(keys >> 12) % len(self.words)] & masks == masks

    def may_hold_column(self, keys: Column) -> Column:
        """Apply ``may_hold`` to a non-null column, to filter out most rows before a join."""

        def probe_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(batch.to_numpy()))

        return arrow_udf(probe_batch, "boolean")(keys)
