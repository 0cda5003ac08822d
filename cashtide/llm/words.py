"""Word counting and word hashing. Hashes ignore case, punctuation and whitespace."""

import sys
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cashtide.llm.batches import flat_bytes, with_batch_columns
from cashtide.llm.frames import text_or_empty


def _find_code_point_ranges(pattern: str) -> list[tuple[int, int]]:
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    matches = regex.finditer(
        pattern, all_code_points.decode("utf-32-le", "surrogatepass")
    )
    return [match.span() for match in matches]


# A word is a sequence of letters, marks and digits, or one character of a script without spaces.
_APART, _JOINING, _ALONE = range(3)
_CHARACTER_CLASS_RANGES = {
    _JOINING: _find_code_point_ranges(r"[\p{L}\p{M}\p{N}]+"),
    _ALONE: _find_code_point_ranges(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]+"),
}

# Odd multipliers with well-mixed bits.
_BASE = np.uint64(0xBF58476D1CE4E5B9)
_MIX = np.uint64(0x94D049BB133111EB)


def with_word_counts(
    df: DataFrame, output_column: str, text_column: str = "text"
) -> DataFrame:
    """Add ``output_column`` with the word count, splitting on ASCII whitespace (0 for null)."""

    def count_words(texts: pa.Array) -> list:
        data, offsets = flat_bytes(texts)
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        follows_boundary = np.append(True, is_space)
        follows_boundary[offsets] = True
        return [
            np.diff(
                np.searchsorted(
                    np.flatnonzero(follows_boundary[:-1] & ~is_space), offsets
                )
            )
        ]

    return with_batch_columns(
        df, text_or_empty(text_column), f"`{output_column}` bigint", lambda: count_words
    )


class WordHasher:
    """Per-task word hasher that uses vectorised operations on one text at a time."""

    def __init__(self):
        self._kinds = np.full(sys.maxunicode + 1, _APART, np.uint8)
        for char_class, ranges in _CHARACTER_CLASS_RANGES.items():
            for start, stop in ranges:
                self._kinds[start:stop] = char_class

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of 64-bit word hashes and the offsets that delimit each text."""
        hashes_per_text = [
            self._hash_words(text) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return np.concatenate(hashes_per_text).view(np.int64), np.cumsum(
            [0, *map(len, hashes_per_text)]
        )

    def _hash_words(self, text: bytes) -> np.ndarray:
        """Compute a polynomial hash of each word's code points, followed by a bit-mixing step."""
        normalised = (
            " "
            + unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
        )
        code_points = np.frombuffer(normalised.encode("utf-32-le"), "<u4")
        char_classes = self._kinds.take(code_points)
        word_char_idx = np.flatnonzero(char_classes)
        starts = np.flatnonzero(
            (char_classes[word_char_idx] & char_classes[word_char_idx - 1]) != _JOINING
        )
        lengths = np.diff(starts, append=len(word_char_idx))
        powers = np.cumprod(np.full(lengths.max(initial=0), _BASE))
        positions_in_word = np.arange(len(word_char_idx)) - np.repeat(starts, lengths)
        hashes = np.add.reduceat(
            code_points[word_char_idx] * powers[positions_in_word], starts
        )
        hashes = (hashes ^ hashes >> 32) * _MIX
        return hashes ^ hashes >> 32
