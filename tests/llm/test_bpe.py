import struct
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cashtide.llm import batches, bpe
from cashtide.llm.queries import token_round_trip, resolve_tokenizer_path
from tests.llm.support import (
    documents,
    generate_text,
    rank_encoding,
    with_extra_columns,
)
from tests.support.compare import records, run_sql, collect_sorted_tuples
from tests.support.plans import get_physical_plan
from tests.support.rows import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's  they'll 's\n\n end \t",
    "naïve 日本語 🙂👩\u200d👩\u200d👧 a\u00a0 \u3000b \x85 \x1c\x00",
    "before <|endoftext|> after",
    "x" * 20_000,
    generate_text(1, 5_000),
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoder(vocabulary) -> bpe.Encoder:
    return bpe.Encoder(vocabulary)


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.text(" \n\t'stl1.,é日\u00a0\u2003\u3000🙂") | st.text(), min_size=1))
def test_encoder_matches_tiktoken_for_any_batch(encoder, texts):
    tokens = encoder(pa.array(texts))
    assert tokens.token_ids.to_pylist() == [
        rank_encoding().encode_ordinary(text) for text in texts
    ]
    assert tokens.decoded_bytes.to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_cache_overflow_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(batches, "CACHE_BYTES", 100)
    encoder = bpe.Encoder(bpe.Vocabulary.from_ranks(resolve_tokenizer_path(name)))
    for text in EDGE_CASE_TEXTS[1:] * 2:
        assert encoder(pa.array([text])).ids.tolist() == rank_encoding(
            name
        ).encode_ordinary(text)


def test_ids_and_offsets_match_huggingface_tokenizer(spark, vocabulary):
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs_df = with_extra_columns(documents(spark, rows), "n_tokens converted token_ids")
    encoded_rows = records(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary))
    assert len(encoded_rows) == len(rows)
    for row in encoded_rows:
        expected = hf_tokenizer.encode(row["text"] or "", add_special_tokens=False)
        assert (row["token_ids"], row["n_tokens"]) == (expected.ids, len(expected))
        assert list(zip(row["token_starts"], row["token_ends"])) == expected.offsets
        assert (row["decoded_text"], row["converted"]) == (row["text"] or "", "extra")


def test_text_longer_than_slice_is_not_truncated(spark, vocabulary):
    texts = ["a", " word" * 1_000_000, "b"]
    docs_df = documents(spark, enumerate(texts)).coalesce(1)
    encoded_df = bpe.encode(docs_df, vocabulary, ["n_tokens", "decoded_bytes"])
    actual_df = encoded_df.selectExpr(
        "doc_id", "n_tokens", "string(decoded_bytes) = text"
    )
    assert collect_sorted_tuples(actual_df) == [
        (0, 1, True),
        (1, 1_000_000, True),
        (2, 1, True),
    ]


def test_split_character_decodes_to_exact_bytes_and_replacement_character(
    spark, vocabulary
):
    ids = rank_encoding().encode_ordinary("a🙂")
    id_lists = [ids[:-1], ids[-1:], None, [ids[0], None, -1, 10**12]]
    tokens_df = make_df(spark, "n int, token_ids array<bigint>", enumerate(id_lists))
    head, tail, null, unknown = records(bpe.decode(tokens_df, vocabulary).orderBy("n"))
    assert head["decoded_bytes"] + tail["decoded_bytes"] == "a🙂".encode()
    assert [row["decoded_text"] for row in (head, null, unknown)] == [
        "a�",
        "",
        "a" + "�" * 3,
    ]


def test_filtered_encoding_runs_udf_once_without_shuffle(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
    plan = get_physical_plan(
        bpe.encode(documents(spark, [(1, "a")]), vocabulary).filter("n_tokens > 0")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="not a lossless byte-level"):
        bpe.Vocabulary.from_json(resolve_tokenizer_path("word_bpe_49k.json"))


def test_sample_documents_round_trip_losslessly(spark, sample_dir):
    expected = []
    for row in run_sql(sample_dir, "FROM documents ORDER BY doc_id"):
        ids = rank_encoding().encode_ordinary(row["text"])
        hash_inputs = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert collect_sorted_tuples(token_round_trip(spark, sample_dir)) == expected
