"""Convert raw documents to training tokens: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared
folder and read back, so executor loss only requires recomputing the current stage.

All stages handle null IDs and metadata; null, empty and very long texts; duplicate rows; and empty
tables. Columns outside the ``documents`` schema are dropped, regardless of their names.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from cashtide.llm.bloom import BloomFilter
from cashtide.llm.bpe import Vocabulary
from cashtide.llm.decontamination import drop_contaminated
from cashtide.llm.frames import document_key
from cashtide.llm.line_runs import drop_repeated_lines
from cashtide.llm.quality import co_train, build_training_table
from cashtide.llm.quality_views import METADATA_COLUMNS, with_feature_views
from cashtide.llm.queries import (
    read_corpus_table,
    compute_token_digests,
    resolve_tokenizer_path,
)
from cashtide.llm.simhash import drop_near_duplicates
from cashtide.session import build_session
from cashtide.sources.workspace import stage, get_working_folder_sizes

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train the quality classifier on ``docs`` and ``labels``, and drop rejected documents.

    Texts without words are rejected. Duplicate rows are kept or dropped together. Features are
    computed once per text, and a Bloom filter of rejected texts limits the anti-join to candidates.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    labels_df = read_corpus_table(spark, sf_dir, "labels")
    row_key = struct(
        document_key("doc_id", "text").alias("document"), *METADATA_COLUMNS
    )
    keyed_df = docs.withColumn("row", row_key)
    features_df = build_training_table(
        with_feature_views(keyed_df), labels_df, more=["row"]
    )
    rejected_df = stage(
        co_train(features_df).score(features_df).filter("NOT keep").select("row"),
        "rejected",
    )
    digest_column = "row.document.digest"
    maybe_rejected = BloomFilter.of(rejected_df, digest_column).may_hold_column(
        col(digest_column)
    )
    false_positives_df = keyed_df.filter(maybe_rejected).join(
        rejected_df, "row", "left_anti"
    )
    return (
        keyed_df.filter(~maybe_rejected)
        .unionByName(false_positives_df)
        .select(DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in at least ten documents, and recompute ``n_chars``.

    No rows are dropped. Null texts and texts that lose all their lines become empty strings.
    """
    cleaned_df = drop_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    return cleaned_df.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each SimHash cluster (3-word shingles, Hamming distance at most 3).

    Texts without words form one cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a ``benchmark`` item. Keep null and empty texts."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark_df)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, with digests of the IDs and of their decoded bytes.

    Null and empty texts have no tokens.
    """
    vocabulary = Vocabulary.from_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    return compute_token_digests(docs, vocabulary, "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Clean and tokenise a corpus.")
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the tokenised documents")
    arguments = parser.parse_args()
    session = build_session()
    run(session, arguments.data_dir).write.parquet(arguments.output)
    print(
        "These working tables are no longer needed:",
        *get_working_folder_sizes(session),
        sep="\n"
    )
