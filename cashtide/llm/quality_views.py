"""Build two feature views of a document from disjoint inputs: its text and its page metadata."""

from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log2, pmod, rint, signum, xxhash64
from pyspark.sql.types import NumericType

from cashtide.llm.batches import (
    Converter,
    flat_bytes,
    flat_values,
    list_array,
    with_batch_columns,
)
from cashtide.llm.frames import text_or_empty
from cashtide.llm.words import WordHasher

VIEW_COLUMNS = ("text_view", "metadata_view")
METADATA_COLUMNS = ("source", "lang", "n_chars")

_WORD_BUCKETS = 128
_METADATA_BUCKETS = 128
_WORD_STATISTICS = 7
# Added to the word count when computing ratios, so very short texts do not get extreme values.
_SMOOTHING_WORDS = 10

_BYTE_CLASSES = [
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " ",
    "\n",
    punctuation,
    *punctuation,
]
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in members for byte in range(256)] for members in _BYTE_CLASSES]
    + [[byte > 127 for byte in range(256)]],
    float,
)
_TEXT_WIDTH = _WORD_STATISTICS + len(_BYTE_CLASS_MASKS) + _WORD_BUCKETS


def with_feature_views(
    documents: DataFrame,
    text_column: str = "text",
    metadata_columns: Sequence[str] = METADATA_COLUMNS,
) -> DataFrame:
    """Add ``text_view`` and ``metadata_view``, overwriting any existing columns with those names.

    The text view holds hashed word frequencies, character class ratios and repetition statistics
    for the full text. It is all zeros if the text is null or has no words. The metadata view hashes
    each value, including null, to a bucket; numbers are first binned by order of magnitude.
    """
    with_metadata = documents.withColumn(
        "metadata_view", metadata_view(documents, metadata_columns)
    )
    text = text_or_empty(text_column)
    return with_batch_columns(
        with_metadata, text, "text_view array<float>", text_describer
    )


def metadata_view(documents: DataFrame, columns: Sequence[str]) -> Column:
    return array(*(_metadata_bucket(documents, name) for name in columns)).cast(
        "array<int>"
    )


def build_design_matrices(
    text_views: pa.Array, metadata_views: pa.Array
) -> list[np.ndarray]:
    """Build a design matrix per view, with one row per document and a leading intercept column."""
    text = np.ones((len(text_views), 1 + _TEXT_WIDTH))
    text[:, 1:] = flat_values(text_views)[0].reshape(-1, _TEXT_WIDTH)
    buckets, offsets = flat_values(metadata_views)
    metadata = np.zeros((len(text), 1 + _METADATA_BUCKETS))
    metadata[:, 0] = 1
    metadata[np.repeat(np.arange(len(text)), np.diff(offsets)), 1 + buckets] = 1
    return [text, metadata]


def has_words(text_matrix: np.ndarray) -> np.ndarray:
    return text_matrix[:, 1] > 0


def _metadata_bucket(documents: DataFrame, name: str) -> Column:
    value = col(name)
    if isinstance(documents.schema[name].dataType, NumericType):
        number = value.cast("double")
        value = rint(signum(number) * log2(1 + F.abs(number)))
    return pmod(xxhash64(lit(name), value.cast("string")), lit(_METADATA_BUCKETS))


def text_describer() -> Converter:
    """Create a per-task converter that extracts text view features from a batch of texts."""
    hash_words = WordHasher()

    def convert(texts: pa.Array) -> list:
        text_bytes, byte_offsets = flat_bytes(texts)
        word_hashes, word_offsets = hash_words(texts)
        features = np.zeros((len(texts), _TEXT_WIDTH), np.float32)
        for row, (byte_start, byte_end), (word_start, word_end) in zip(
            features, pairwise(byte_offsets), pairwise(word_offsets)
        ):
            if word_end > word_start:
                row[:] = _extract_text_features(
                    text_bytes[byte_start:byte_end], word_hashes[word_start:word_end]
                )
        return [list_array(features.ravel(), np.arange(len(texts) + 1) * _TEXT_WIDTH)]

    return convert


def _extract_text_features(
    text_bytes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    smoothed_count = len(word_hashes) + _SMOOTHING_WORDS
    _, counts = np.unique(word_hashes, return_counts=True)
    bigrams = np.sort(word_hashes[:-1] * 31 + word_hashes[1:])
    word_stats = [
        np.log1p(len(word_hashes)) / 10,
        np.log(len(text_bytes) / len(word_hashes)) / 2,
        (len(word_hashes) - len(counts)) / smoothed_count,
        (counts.max() - 1) / smoothed_count,
        np.count_nonzero(counts == 1) / smoothed_count,
        np.count_nonzero(word_hashes[:-1] == word_hashes[1:]) / smoothed_count,
        np.count_nonzero(bigrams[:-1] == bigrams[1:]) / smoothed_count,
    ]
    char_ratios = (
        _BYTE_CLASS_MASKS
        @ np.bincount(text_bytes, minlength=256)
        / (len(text_bytes) + 6 * _SMOOTHING_WORDS)
    )
    word_freqs = (
        np.bincount(word_hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS)
        / smoothed_count
    )
    return np.concatenate([word_stats, np.sqrt(char_ratios), word_freqs])
