"""Byte-level BPE encoding and decoding over Arrow batches, using the tokenizers library.

The library represents each byte as a printable character. Decoding inverts that mapping and
concatenates the token bytes before UTF-8 decoding, because one character can span several tokens.
No shuffle is required.
"""

import json
from base64 import b64decode
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, transform
from tokenizers import Tokenizer, models, pre_tokenizers

from cashtide.llm.batches import (
    Converter,
    PieceCache,
    binary_array,
    flat_bytes,
    flat_values,
    list_array,
    with_batch_columns,
    find_word_boundaries,
)
from cashtide.llm.frames import text_or_empty

# Output columns supported by ``encode``, mapped to their Spark SQL types.
OUTPUTS = {
    "n_tokens": "bigint",
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "token_starts": "array<int>",
    "token_ends": "array<int>",
    "decoded_bytes": "binary",
}

_PIECES_PER_CALL = 256
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def build_byte_to_unicode_map() -> dict[int, int]:
    """Map printable bytes to their own code points, and the rest to consecutive ones from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | {
        byte: 256 + i for i, byte in enumerate(unprintable)
    }


@dataclass(frozen=True)
class Vocabulary:
    """A serialized byte-level tokenizer and its lookup table from token id to bytes.

    The file is read on the driver and shipped with the job, so executors do not need access to it.
    """

    definition: str
    token_bytes: pa.Array

    @classmethod
    def from_json(cls, path: str) -> "Vocabulary":
        """Read a file of the tokenizers library. Only lossless byte-level BPE is accepted."""
        text = Path(path).read_text(encoding="utf-8")
        spec = json.loads(text)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(spec[step] for step in ("normalizer", "truncation", "padding"))
            or not all(token["special"] for token in spec["added_tokens"])
        ):
            raise ValueError(f"{path} is not a lossless byte-level BPE tokenizer")
        return cls._of(Tokenizer.from_str(text))

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line.

        Two tokens merge if their concatenation is in the vocabulary. Lower ranks merge first.
        """
        byte_to_unicode = build_byte_to_unicode_map()
        ranks = {
            b64decode(token).decode("latin-1").translate(byte_to_unicode): int(rank)
            for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(ranks, key=ranks.get)
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls._of(tokenizer)

    @classmethod
    def _of(cls, tokenizer: Tokenizer) -> "Vocabulary":
        unicode_to_byte = {
            code: byte for byte, code in build_byte_to_unicode_map().items()
        }
        token_to_id = tokenizer.get_vocab()
        if not all(chr(code) in token_to_id for code in unicode_to_byte):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        special_tokens = tokenizer.get_added_tokens_decoder()
        # The extra final entry is the fallback for out-of-vocabulary ids.
        token_bytes = [_UNKNOWN_TOKEN] * (max(token_to_id.values()) + 2)
        for token, i in token_to_id.items():
            token_bytes[i] = (
                token.encode()
                if i in special_tokens
                else token.translate(unicode_to_byte).encode("latin1")
            )
        return cls(tokenizer.to_str(), pa.array(token_bytes, pa.binary()))


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("n_tokens", "token_ids", "token_starts", "token_ends"),
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text and add the requested output columns, replacing any that exist.

    - ``n_tokens``, ``token_ids``, and ``packed_ids`` (little-endian unsigned 32-bit integers).
    - ``token_starts`` and ``token_ends``: each token's code point offsets, end exclusive. A
      character split across tokens is included in each of their spans.
    - ``decoded_bytes``: the ids decoded back to bytes in the same pass.

    Null and empty texts produce no tokens. Special token strings are encoded as ordinary text, and
    invalid UTF-8 bytes as question marks. All rows are preserved, including duplicates, and other
    columns are not inspected. Empty input produces empty output.
    """
    get_encoder = make_worker_encoder_factory(documents.sparkSession, vocabulary)

    def make_converter() -> Converter:
        encoder = get_encoder()

        def convert(texts: pa.Array) -> list:
            tokens = encoder(texts)
            return [getattr(tokens, name) for name in outputs]

        return convert

    schema = ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs)
    return with_batch_columns(
        documents, text_or_empty(text_column), schema, make_converter
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into ``decoded_bytes`` and ``decoded_text``, replacing them if present.

    The bytes are lossless, so results for consecutive id chunks can be concatenated. In the text,
    a character truncated at either end becomes U+FFFD. Null or unknown ids become U+FFFD in both
    columns. A null array is treated as empty.
    """
    token_bytes = vocabulary.token_bytes
    unk_id = len(token_bytes) - 1

    def convert(id_lists: pa.Array) -> list:
        ids, offsets = flat_values(id_lists)
        decoded = _decode_ids(
            token_bytes, np.where((ids < 0) | (ids > unk_id), unk_id, ids), offsets
        )
        return [
            decoded,
            [data.decode(errors="replace") for data in decoded.to_pylist()],
        ]

    ids = coalesce(col(ids_column).cast("array<bigint>"), array())
    ids = transform(ids, lambda token_id: coalesce(token_id, lit(unk_id)))
    schema = "decoded_bytes binary, decoded_text string"
    return with_batch_columns(df, ids, schema, lambda: convert)


def with_packed_ids(df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
    """Add ``packed_ids``: the ids as little-endian unsigned 32-bit integers, for a data loader."""

    def convert(id_lists: pa.Array) -> list:
        return [_pack_ids(*flat_values(id_lists))]

    return with_batch_columns(df, col(ids_column), "packed_ids binary", lambda: convert)


@dataclass
class TokenBatch:
    """Flattened token ids for a batch of texts, with the offsets that delimit each text."""

    ids: np.ndarray
    bounds: np.ndarray
    token_bytes: pa.Array

    @property
    def n_tokens(self) -> np.ndarray:
        return np.diff(self.bounds).astype(np.int64)

    @property
    def token_ids(self) -> pa.Array:
        return list_array(self.ids, self.bounds)

    @property
    def packed_ids(self) -> pa.Array:
        return _pack_ids(self.ids, self.bounds)

    @property
    def token_starts(self) -> pa.Array:
        return list_array(self._offsets[0], self.bounds)

    @property
    def token_ends(self) -> pa.Array:
        return list_array(self._offsets[1], self.bounds)

    @property
    def decoded_bytes(self) -> pa.Array:
        return _decode_ids(self.token_bytes, self.ids, self.bounds)

    @cached_property
    def _offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Convert byte offsets to character offsets by counting UTF-8 leading bytes."""
        data, byte_offsets = flat_bytes(self.token_bytes.take(self.ids))
        char_counts = np.cumulative_sum(
            data & 0xC0 != 0x80, dtype=np.int32, include_initial=True
        )
        text_starts = np.repeat(
            char_counts[byte_offsets[self.bounds[:-1]]], self.n_tokens
        )
        return (
            char_counts[byte_offsets[:-1] + 1] - 1 - text_starts,
            char_counts[byte_offsets[1:]] - text_starts,
        )


class Encoder:
    """Batch text encoder with a per-word cache.

    The byte-level split pattern never matches across a boundary from ``find_word_boundaries``, so
    encoding each distinct word once yields the same ids as encoding the full text.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._token_bytes = vocabulary.token_bytes
        self._token_lengths = np.diff(flat_bytes(vocabulary.token_bytes)[1])
        self._cache = PieceCache(pa.int32())

    def __call__(self, texts: pa.Array) -> TokenBatch:
        return TokenBatch(
            *self._cache.apply(self._encode_pieces, texts), self._token_bytes
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces concatenated at word boundaries, then split the ids by byte length."""
        data, offsets = flat_bytes(pieces)
        starts_chunk = ~find_word_boundaries(data, offsets)[offsets]
        starts_chunk[::_PIECES_PER_CALL] = True
        ids = [np.empty(0, np.int32)]
        for chunk in binary_array(data, offsets[starts_chunk]).to_pylist():
            text = (
                chunk.decode(errors="surrogateescape").encode(errors="replace").decode()
            )
            (encoded,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
        ids = np.concatenate(ids)
        token_ends = np.cumsum(self._token_lengths[ids])
        return list_array(ids, np.searchsorted(token_ends, offsets, side="right"))


def make_worker_encoder_factory(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Return a factory that reuses one encoder and its word cache across a Python worker's tasks.

    A worker caches a broadcast value until it runs a task that does not use it.
    """
    broadcast_state = spark.sparkContext.broadcast({"vocabulary": vars(vocabulary)})

    def get_encoder() -> Encoder:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(Vocabulary(**state["vocabulary"]))
        return state["encoder"]

    return get_encoder


def _decode_ids(
    token_bytes: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    data, byte_offsets = flat_bytes(token_bytes.take(ids))
    return binary_array(data, byte_offsets[offsets])


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(ids.astype("<u4"), 4 * offsets)
