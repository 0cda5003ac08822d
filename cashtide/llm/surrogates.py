"""PII pseudonymization using keyed, format-preserving surrogates consistent across the corpus.

1. Learn names from mentions that can be identified by their context.
2. Scan every text for PII patterns and learned names. Full names match anywhere. A single name
   token matches alone or with a new family name, unless it is often lowercase in the corpus.
3. Resolve each entity's kind and gender once, from all of its mentions.
4. Derive candidate surrogates from a secret key. A candidate is rejected if it collides with a real
   entity anywhere in the corpus or with an assigned surrogate, and the entity is retried. Distinct
   entities therefore never merge, and no surrogate equals detected personal data.
5. Rewrite the texts. A Bloom filter lets documents without entities skip the join.

All checks are joins and aggregations. Intermediate tables contain only keyed digests and
surrogates, never raw text or real values.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    mode,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from cashtide.llm.batches import with_batch_columns
from cashtide.llm.bloom import BloomFilter
from cashtide.llm.entities import (
    Key,
    find_mentions,
    generate_surrogate,
    format_surrogate,
    make_format_template,
    prefilter_texts,
)
from cashtide.llm.frames import text_or_empty, unique_column_name
from cashtide.llm.name_finding import (
    NAME_HINT,
    all_words,
    iter_candidate_name_words,
    find_names_in_context,
)
from cashtide.llm.person_names import FAMILY, FEMALE, GIVEN, MALE, NAME_KINDS
from cashtide.sources.workspace import stage

# A name token is also a common word if it is lowercase in more than this fraction of its texts.
_COMMON_WORD_THRESHOLD = 0.2
_MAX_CANDIDATES = 256
# This many consecutive rejections only occur when nearly all valid values of a kind are in use.
_MAX_ATTEMPTS = 8192

_DETECTION_SCHEMA = """
    sightings array<struct<entity: string, kind: string, shape: string, witness: bigint>>,
    usage array<struct<word: bigint, is_lower: boolean>>
"""
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def replace_personal_data(
    documents: DataFrame,
    key: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace PII with surrogates, adding ``n_entities`` and their ``spans`` in the new text.

    Covers email and IP addresses, phone, card, bank account and social security numbers, secrets
    and names. Surrogates preserve format, check digit validity, script and gender. If the corpus
    exhausts a format, a wider valid format is used. The result is deterministic for a given corpus
    and key. A name with equal numbers of female and male mentions may get either gender.

    Texts are scanned in full. Those without PII, including null and empty texts, are unchanged.
    All rows are preserved, including duplicates and rows with a null id. Existing ``n_entities``
    and ``spans`` columns are replaced and other columns pass through. Empty input returns no rows.
    """
    secret_key = Key.of(key)
    text = make_valid_utf8(text_or_empty(text_column))
    key_column = unique_column_name(documents, "document")
    digest = xxhash64(lit(secret_key.tag("document")), text).alias("digest")
    keyed = documents.withColumn(key_column, struct(col(id_column).alias("id"), digest))

    mentions = _detect_entities(
        keyed.select(key_column, text).toDF("document", "text"), secret_key
    )
    surrogates = assign_surrogates(_resolve_entity_kinds(mentions), secret_key)
    by_document = (
        mentions.select("document", "entity")
        .join(surrogates, "entity")
        .groupBy("document")
    )
    edits = stage(
        by_document.agg(collect_set(struct(*surrogates.columns)).alias("edits")),
        "edits",
    )
    rewritten = _apply_edits(keyed, key_column, text_column, edits, secret_key).drop(
        key_column
    )
    return rewritten.withColumn("n_entities", size("spans").cast("long"))


def assign_surrogates(entities: DataFrame, key: Key) -> DataFrame:
    """Assign each ``entity`` digest a unique ``surrogate`` that matches no real entity.

    Surrogates are derived from the entity's ``kind`` and ``shape``. In each pass, an entity takes
    its first unused candidate, and collisions are resolved in favour of the smallest digest.
    """
    pending = stage(entities.select("entity", "kind", "shape"), "entities")
    used_digests = pending.select(col("entity").alias("digest"))
    assigned_dfs = [pending.withColumnRenamed("shape", "surrogate").limit(0)]
    attempts = range(1)
    while pending_row := pending.first():
        if attempts.start > _MAX_ATTEMPTS:
            raise ValueError(
                f"the corpus leaves no valid {pending_row.kind} free as a surrogate"
            )
        accepted = stage(
            _select_unique_candidates(pending, used_digests, key, attempts),
            "surrogates",
        )
        assigned_dfs.append(accepted.drop("digest"))
        used_digests = used_digests.union(accepted.select("digest"))
        pending = stage(pending.join(accepted, "entity", "left_anti"), "entities")
        attempts = range(
            attempts.stop, attempts.stop + min(4 * len(attempts), _MAX_CANDIDATES)
        )
    return reduce(DataFrame.unionByName, assigned_dfs)


def _detect_entities(texts: DataFrame, key: Key) -> DataFrame:
    """Return the ``entity`` digests in each ``document``, with ``shape`` and ``kind`` if known.

    ``witness`` is the keyed tag of the learned name that supports a mention. It is valid unless
    the name token is also a common word.
    """
    schema = "learnt array<struct<witness: bigint, word: bigint>>"
    text = col("text")
    learned_names = with_batch_columns(
        texts, text, schema, lambda: partial(_learn_entities, key)
    )
    learned_names = stage(
        learned_names.select(inline("learnt")).distinct(), "learnt-names"
    )
    detect_batch = partial(_detect_mentions, key, BloomFilter.of(learned_names, "word"))
    detections = with_batch_columns(
        texts, text, _DETECTION_SCHEMA, lambda: detect_batch
    ).drop("text")
    detections = stage(
        detections.filter(size("sightings") + size("usage") > 0), "sightings"
    )

    lowercase_ratio = avg(col("is_lower").cast("int")).alias("share")
    word_stats = detections.select(inline("usage")).groupBy("word").agg(lowercase_ratio)
    valid_names = learned_names.join(
        word_stats.filter(col("share") > _COMMON_WORD_THRESHOLD), "word", "left_anti"
    )
    mentions = detections.select("document", inline("sightings"))
    confirmed_mentions = mentions.join(
        stage(valid_names, "witnesses"), "witness", "left_semi"
    )
    return mentions.filter(isnull("witness")).unionByName(confirmed_mentions)


def _resolve_entity_kinds(mentions: DataFrame) -> DataFrame:
    """Pick each entity's most frequent kind, pooling given names before resolving their gender."""
    kind = col("kind")
    most_common_kind = mode(
        when(kind.isin(FEMALE, MALE), GIVEN).otherwise(kind), deterministic=True
    )
    female_margin = count_if(kind == FEMALE) - count_if(kind == MALE)
    resolved_kind = (
        when(most_common_kind != GIVEN, most_common_kind)
        .when(female_margin > 0, FEMALE)
        .when(female_margin < 0, MALE)
    )
    observed_shapes = collect_set(struct("kind", "shape")).alias("seen")
    resolved = mentions.groupBy("entity").agg(
        resolved_kind.otherwise(GIVEN).alias("kind"), observed_shapes
    )
    shape_expr = "coalesce(get(filter(seen, its -> its.kind = kind), 0), seen[0]).shape"
    return resolved.withColumn("shape", expr(shape_expr))


def _select_unique_candidates(
    pending: DataFrame, used_digests: DataFrame, key: Key, attempts: range
) -> DataFrame:
    def generate_candidates(entities: pa.Array) -> list:
        candidate_lists = (
            [generate_surrogate(key, **row, attempt=n) for n in attempts]
            for row in entities.to_pylist()
        )
        return [
            [
                [(value, key.digest(value)) for value in candidates]
                for candidates in candidate_lists
            ]
        ]

    schema = "proposals array<struct<surrogate: string, digest: string>>"
    source = struct("shape", "entity", "kind")
    with_candidates = with_batch_columns(
        pending, source, schema, lambda: generate_candidates
    )
    return (
        with_candidates.select("entity", "kind", posexplode("proposals"))
        .join(used_digests, col("col.digest") == col("digest"), "left_anti")
        .groupBy("entity", "kind")
        .agg(min_by("col", "pos").alias("first"))
        .groupBy("first.surrogate", "first.digest")
        .agg(F.min(struct("entity", "kind")).alias("winner"))
        .select("winner.*", "surrogate", "digest")
    )


def _apply_edits(
    df: DataFrame, key_column: str, text_column: str, edits: DataFrame, key: Key
) -> DataFrame:
    """Join ``edits`` on ``key_column``, rewrite the texts and add ``spans``."""
    may_have_edits = BloomFilter.of(edits, "document.digest").may_hold_column(
        col(key_column).digest
    )
    edits_column, new_text_column = (
        unique_column_name(df, name) for name in ("edits", "new")
    )
    joined = df.filter(may_have_edits).join(
        edits.toDF(key_column, edits_column), key_column, "left"
    )
    source = struct(make_valid_utf8(text_or_empty(text_column)), edits_column)
    schema = f"{new_text_column} string, spans {_SPANS_TYPE}"
    rewritten = with_batch_columns(
        joined, source, schema, lambda: partial(_rewrite_documents, key)
    )
    rewritten = rewritten.withColumn(
        text_column, coalesce(new_text_column, text_column)
    ).drop(edits_column, new_text_column)
    return (
        df.filter(~may_have_edits)
        .withColumn("spans", array().cast(_SPANS_TYPE))
        .unionByName(rewritten)
    )


def _learn_entities(key: Key, texts: pa.Array) -> list:
    learned_names = [set() for _ in range(len(texts))]
    for row, text in prefilter_texts(NAME_HINT, texts):
        for parts in find_names_in_context(text):
            words = [text[start:end].lower() for start, end, _ in parts]
            for word, (*_, kind) in zip(words, parts):
                match_types = ["alone"] if kind == FAMILY else ["alone", "first"]
                learned_names[row].update(
                    (key.tag(match_type, word), key.tag(word))
                    for match_type in match_types
                )
            learned_names[row].add(
                (key.tag("full", *sorted([words[0], words[-1]])), None)
            )
    return [list(map(list, learned_names))]


def _detect_mentions(key: Key, known: BloomFilter, texts: pa.Array) -> list:
    mentions = [
        {
            (key.digest(value), kind, make_format_template(key, kind, value), None)
            for *_, kind, value in matches
        }
        for matches in find_mentions(texts)
    ]
    usage = [set() for _ in range(len(texts))]
    if known.words.any():
        strings = texts.to_pylist()
        word_sets = list(map(all_words, strings))
        vocabulary = list(set().union(*word_sets))
        tags = np.array([key.tag(word.lower()) for word in vocabulary], np.int64)
        names = set(compress(vocabulary, known.may_hold(tags)))
        for row, matches in enumerate(words & names for words in word_sets):
            usage[row].update(
                (key.tag(word.lower()), word.islower()) for word in matches
            )
            if not all(map(str.islower, matches)):
                mentions[row].update(_iter_name_candidates(key, strings[row], matches))
    return [list(map(list, mentions)), list(map(list, usage))]


def _iter_name_candidates(
    key: Key, text: str, learned_words: set[str]
) -> Iterator[tuple]:
    """Yield mentions that need a ``witness`` to confirm them: learned and adjacent words."""

    def make_mention(value: str, kind: str | None, *tag_parts: str) -> tuple:
        return (
            key.digest(value),
            kind,
            make_format_template(key, FAMILY, value),
            key.tag(*tag_parts),
        )

    contexts = {
        (word, "," in separator, next_word)
        for _, word, separator, next_word in iter_candidate_name_words(text)
    }
    for word, has_comma, next_word in (
        context for context in contexts if context[0] in learned_words
    ):
        pair = word.lower(), next_word.lower()
        yield make_mention(pair[0], None, "alone", pair[0])
        if next_word in learned_words:
            yield from (
                make_mention(part, None, "full", *sorted(pair)) for part in pair
            )
        if next_word and not has_comma:
            yield make_mention(pair[1], FAMILY, "first", pair[0])


def _rewrite_documents(key: Key, documents: pa.Array) -> list:
    texts, edits = documents.flatten()
    edits = [
        {edit.pop("entity"): edit for edit in row_edits or ()}
        for row_edits in edits.to_pylist()
    ]
    rows_with_names = {
        row
        for row, row_edits in enumerate(edits)
        for entry in row_edits.values()
        if entry["kind"] in NAME_KINDS
    }
    new_texts, span_lists = [], []
    for text, row_edits, mentions in zip(
        texts.to_pylist(), edits, find_mentions(texts, rows_with_names)
    ):
        segments, spans, cursor, shift = [], [], 0, 0
        for start, end, kind, value in mentions:
            if edit := row_edits.get(key.digest(value)):
                replacement = format_surrogate(kind, text[start:end], edit["surrogate"])
                segments += [text[cursor:start], replacement]
                spans.append(
                    (edit["kind"], start + shift, start + shift + len(replacement))
                )
                cursor = end
                shift = shift + len(replacement) - (end - start)
        new_texts.append("".join(segments) + text[cursor:] if spans else None)
        span_lists.append(spans)
    return [new_texts, span_lists]
