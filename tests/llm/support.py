"""Synthetic documents and single-machine reference implementations of the operators."""

import base64
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cashtide.llm.queries import resolve_tokenizer_path
from tests.support.rows import make_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# The pre-tokenisation regex used with the BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame from tuples starting with an ID and a text."""
    return make_df(spark, DOCUMENTS, list(rows)).coalesce(3)


def with_extra_columns(df: DataFrame, names: str) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in names.split()})


def generate_text(seed: int, n_words: int) -> str:
    rng = Random(seed)
    words = (rng.choices("aeinorstl", k=rng.randint(2, 7)) for _ in range(n_words))
    return " ".join(map("".join, words))


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


@cache
def rank_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(r"[^ \t-\r]+", ascii_lower(text or ""))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, comparing all fingerprint pairs."""
    ids = np.array(sorted(fingerprints))
    bits = np.array([fingerprints[doc_id] % 2**64 for doc_id in ids], np.uint64)
    roots = np.full(len(ids), -1)
    for root in range(len(ids)):
        stack = [root] if roots[root] < 0 else []
        while stack:
            within_radius = np.bitwise_count(bits ^ bits[stack.pop()]) <= radius
            neighbours = np.flatnonzero(within_radius & (roots < 0))
            roots[neighbours] = root
            stack += list(neighbours)
    return dict(zip(ids.tolist(), ids[roots].tolist()))


def reference_line_dedup(
    texts: Sequence[str | None], min_documents: int
) -> list[list[str]]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_lines = [(text or "").split("\n") for text in texts]
    counts = Counter(
        key for lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    return [
        [line for line in lines if counts[normalize(line)] < min_documents]
        for lines in doc_lines
    ]
