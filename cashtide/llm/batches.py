"""Executor-side vectorized operations on size-bounded slices of Arrow batches."""

import gc
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashtide.llm.frames import unique_column_name

SLICE_SIZE = 4 << 20
CACHE_BYTES = 32 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Converter = Callable[[pa.Array], Sequence]

# Lookup table of bytes that can start a UTF-8 whitespace character, plus other control codes.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def with_batch_columns(
    rows: DataFrame,
    source: Column,
    fields: str,
    converter_factory: Callable[[], Converter],
) -> DataFrame:
    """Add the columns declared in the ``fields`` DDL string, replacing any with the same names.

    Each task creates one converter and calls it on consecutive slices of ``source``. The converter
    returns one array or list per field.

    Spark keeps several off-heap copies of each Arrow batch, so the session's batch size limit is
    set to ``SLICE_SIZE`` unless it is already configured.
    """
    if rows.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES_SETTING, SLICE_SIZE)
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_schema(schema))

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = converter_factory()
        for batch in batches:
            for values in iter_bounded_slices(batch):
                columns = [
                    (
                        column
                        if isinstance(column, pa.Array)
                        else pa.array(column, field.type)
                    )
                    for column, field in zip(convert(values), arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)
        # The Python worker is reused across tasks and would otherwise retain this task's memory.
        del convert
        gc.collect()
        pa.default_memory_pool().release_unused()

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF in a downstream filter.
    converted = arrow_udf(convert_batches, schema).asNondeterministic()(source)
    temp_column = unique_column_name(rows, "converted")
    new_columns = {name: col(temp_column)[name] for name in schema.names}
    return (
        rows.withColumn(temp_column, converted)
        .withColumns(new_columns)
        .drop(temp_column)
    )


def iter_bounded_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string or list array into slices of about ``SLICE_SIZE`` bytes or elements.

    Rows are never split. Structs are sized by their first field.
    """
    sized_values = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(sized_values.type)
        else pc.binary_length
    )
    sizes = length_fn(sized_values).fill_null(0).to_numpy()
    split_indices = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_SIZE)) + 1
    )
    for start, stop in pairwise([0, *split_indices, len(values)]):
        yield values[start:stop]


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flat_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of all lists and the offsets that delimit each list."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of ``flat_values``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word boundaries, with one entry per byte plus one for the end.

    A boundary is a space or line feed followed by a visible character, or a comma or period
    preceded by a lowercase ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_bytes = data[:-1]
    next_bytes = data[1:]
    is_boundary[:-2] = (
        (prev_bytes == ord(" ")) | (prev_bytes == ord("\n"))
    ) & ~_MAYBE_SPACE[next_bytes]
    is_punctuation = (next_bytes == ord(",")) | (next_bytes == ord("."))
    is_boundary[1:-1] |= (
        is_punctuation & (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    )
    is_boundary[offsets - 1] = False
    return is_boundary


class PieceCache:
    """Encodes texts as numbers piece by piece, caching the result for each distinct piece.

    Texts are split into pieces with ``find_word_boundaries``. The cache is cleared when full.
    """

    def __init__(self, value_type: pa.DataType):
        self._pieces = pa.array([], pa.binary())
        self._numbers = pa.array([], pa.list_(value_type))

    def apply(
        self, encode: Callable[[pa.Array], pa.Array], texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened encodings of all texts and the offsets that delimit each text.

        ``encode`` must produce the same values for a text's pieces as for the whole text.
        """
        data, text_offsets = flat_bytes(texts)
        is_boundary = find_word_boundaries(data, text_offsets)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = binary_array(data, piece_offsets).dictionary_encode()

        if self._pieces.nbytes + self._numbers.nbytes > CACHE_BYTES:
            self._pieces, self._numbers = self._pieces[:0], self._numbers[:0]
        cache_indices = (
            pc.index_in(pieces.dictionary, self._pieces).fill_null(-1).to_numpy().copy()
        )
        cache_misses = pieces.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        self._numbers = pa.concat_arrays([self._numbers, encode(cache_misses)])

        values, value_offsets = flat_values(
            self._numbers.take(cache_indices).take(pieces.indices)
        )
        return values, value_offsets[np.searchsorted(piece_offsets, text_offsets)]
