"""Queries that run each corpus operator on its full input table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    conv,
    crc32,
    floor,
    format_string,
    get,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    substring,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    xxhash64,
    zip_with,
)

from cashtide.llm import bpe
from cashtide.llm.decontamination import build_contamination_report
from cashtide.llm.frames import text_or_empty
from cashtide.llm.lexical_search import rank_documents
from cashtide.llm.line_runs import drop_repeated_lines
from cashtide.llm.mixing import mix_sources
from cashtide.llm.neighbours import quantize_vectors, top_inner_products
from cashtide.llm.quality import co_train, build_training_table
from cashtide.llm.quality_views import with_feature_views
from cashtide.llm.sharding import assign_kd_shards
from cashtide.llm.simhash import find_near_duplicate_groups
from cashtide.llm.style_tree import extract_main_text
from cashtide.llm.surrogates import replace_personal_data
from cashtide.llm.token_files import TokenFiles
from cashtide.llm.whitening import fit_whitening
from cashtide.llm.words import with_word_counts
from cashtide.operators.ordering import with_row_index
from cashtide.sources.tables import table_path
from cashtide.sources.workspace import new_scratch_path, stage

SURROGATE_KEY_SETTING = "spark.cashtide.surrogate.secret"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with consistent, realistic surrogates.

    The key is read from ``spark.cashtide.surrogate.secret``. If unset, it falls back to a digest of
    all original texts. Reruns are then deterministic, but anyone who can guess the whole corpus can
    derive the key, and the surrogates change whenever any text changes.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    key = spark.conf.get(SURROGATE_KEY_SETTING, "").encode() or _compute_corpus_digest(
        documents
    )
    return replace_personal_data(documents, key).select(
        "doc_id", "text", "n_entities", "spans"
    )


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot by language, source and length.

    Exact duplicates are always co-located, however many there are. Null text is treated as empty
    and has size 1. Documents are never split, regardless of length.
    """
    text = text_or_empty("text")
    dimensions = ["lang", "source", "n_chars"]
    metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("copy_of"),
        *dimensions,
    )
    sharding = assign_kd_shards(
        metadata, dimensions, "size", shards=n_shards, group_column="copy_of"
    )
    return sharding.rows.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality scores and ``keep`` flag from the co-trained classifier."""
    features = with_feature_views(read_corpus_table(spark, data_dir, "documents"))
    table = build_training_table(features, read_corpus_table(spark, data_dir, "labels"))
    scored = co_train(table).score(table)
    return scored.select(
        "doc_id", "keep", "quality_score", "text_score", "metadata_score"
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return line counts and cleaned text hashes."""
    cleaned = drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report which item."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return build_contamination_report(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    vocabulary = bpe.Vocabulary.from_json(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    files = TokenFiles(spark, output_dir or new_scratch_path(spark, "tokens"))
    files.write(read_corpus_table(spark, data_dir, "documents"), vocabulary, end_id=0)
    stored = bpe.with_packed_ids(files.read())
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("packed_ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten matches by inner product for each vector whose id is a multiple of 100."""
    vectors = quantize_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), scale=1024
    )
    queries = vectors.filter(col("id") % 100 == 0)
    return top_inner_products(vectors, queries).withColumnRenamed("id", "vec_id")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return compute_token_digests(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )


def compute_token_digests(
    documents: DataFrame, vocabulary: bpe.Vocabulary, *extra_outputs: str
) -> DataFrame:
    """Encode, decode and hash in one pass. ``extra_outputs`` names other encoder outputs to add."""
    encoded = bpe.encode(
        documents,
        vocabulary,
        ["n_tokens", "packed_ids", "decoded_bytes", *extra_outputs],
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        *extra_outputs,
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 32
) -> DataFrame:
    """Quantise each vector as ``floor(64 * x) + 1_000_000`` and return its top whitened components.

    ``deviation`` is n squared times the vector's squared distance from the mean, or null on 64-bit
    overflow. Vectors with an entry too large to quantise are excluded.
    """
    entries = col("embedding").cast("array<double>")
    quantized = transform(
        entries, lambda x: when(F.abs(x) < 2.0**56, floor(64 * x) + 1_000_000)
    )
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = stage(
        embeddings.select("vec_id", quantized.alias("embedding")), "quantised"
    )
    model = fit_whitening(vectors, components=n_components)

    n = lit(model.n).cast("long")
    sums = lit([*map(str, model.whole_sums())]).try_cast("array<long>")
    diffs = zip_with(
        "embedding", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(diffs, n * 0, lambda acc, x: try_add(acc, try_multiply(x, x)))
    explained = lit(model.explained.tolist()).cast("array<double>")
    return (
        model.apply(vectors.withColumn("deviation", deviation))
        .select("vec_id", "deviation", posexplode("whitened"))
        .select(
            "vec_id",
            (col("pos") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            col("col").alias("whitened"),
            get(explained, "pos").alias("explained"),
            lit(model.identity_error(vectors)).alias("identity_error"),
        )
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a weighted mix the size of the corpus.

    A document is used at most three times. Sources are sorted by name, nulls last, and assigned
    the repeating weights 1, 2, 3.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    source_names = documents.select("source").distinct()
    source_names = source_names.withColumns(
        {"table": lit(0), "unnamed": isnull("source")}
    )
    indexed_sources = with_row_index(
        source_names, ["table"], ["unnamed", "source"], "place"
    )
    weights = indexed_sources.withColumn("weight", col("place") % 3 + 1)
    mix = mix_sources(with_word_counts(documents, "size").drop("text"), weights)
    sampled = mix.documents
    sources = mix.sources.withColumnRenamed("source", "name")
    return sampled.join(sources, col("source").eqNullSafe(col("name"))).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return rank_documents(documents, read_corpus_table(spark, data_dir, "benchmark"))


def _compute_corpus_digest(documents: DataFrame) -> bytes:
    """Compute an order-independent digest from the sums of three chunks of each text's SHA-256."""
    digests = documents.select(sha2(text_or_empty("text"), 256).alias("digest"))
    chunks = (conv(substring("digest", start, 16), 16, 10) for start in (1, 17, 33))
    sums = digests.agg(*(F.sum(chunk.cast("decimal(28)")) for chunk in chunks)).first()
    return " ".join(map(str, sums)).encode()
