"""Main text extraction from web pages, using a site style tree to remove boilerplate.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining", 2003. The
DOM trees of a host's pages are merged. Nodes whose content and presentation vary across pages are
important, while nodes that repeat belong to the site template. ``page_pruning`` aggregates these
scores over subtrees and decides what to prune, once per page layout.

The merged tree is a table with one row per node. It is built by partial aggregation, so work is
spread across all tasks even when the pages are skewed towards one host.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    count,
    get,
    inline,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from cashtide.llm.batches import with_batch_columns
from cashtide.llm.frames import text_or_empty
from cashtide.llm.page_blocks import Block, parse_page, stable_hash
from cashtide.llm.page_pruning import Node, compute_main_text_mask
from cashtide.sources.workspace import stage

MIN_IMPORTANCE = 0.4

# On pages with article markup, deduplication ignores labelled text shorter than this.
_ADVERT_CHARS = 400

_PARSED_PAGE_SCHEMA = """
    version bigint,
    layout bigint,
    beside bigint,
    nodes array<struct<node: bigint, parent: int, is_labelled: boolean, is_article: boolean,
                       is_box: boolean, heading: int>>,
    shown array<struct<style: bigint, chars: bigint, linked: bigint>>,
    blocks array<struct<slot: int, text: string>>
"""


def extract_main_text(
    pages: DataFrame,
    min_importance: float = MIN_IMPORTANCE,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row's id, URL and main ``text``, with one retained block per line.

    A subtree is pruned if all its text scores strictly below ``min_importance`` times the typical
    importance of the main text. Character references are decoded, and whitespace within a block
    is collapsed to a single space.

    Null or empty HTML and boilerplate-only pages produce empty text. Pages are parsed in full,
    regardless of length or depth. A page whose URL is null or has no host is treated as its own
    site. Duplicate rows and rows with a null id are preserved, but duplicate pages count once in
    the tree. Other columns are ignored. Empty input returns no rows.
    """
    parsed = parse_pages(pages, id_column, url_column, html_column)
    with_masks = parsed.join(
        _prune_layouts(parsed, build_site_style_tree(parsed), min_importance), "layout"
    )
    text = array_join(
        F.filter("blocks", lambda block: get("kept", block.slot)).text, "\n"
    )
    return with_masks.select("id", "url", text).toDF(id_column, url_column, "text")


def parse_pages(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Parse each page once and materialize its tree nodes and text blocks."""
    host = lower(
        regexp_extract("url", r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#]*@)?([^/?#]*)", 1)
    )
    normalized = pages.select(id_column, url_column, text_or_empty(html_column))
    normalized = normalized.toDF("id", "url", "html").withColumn(
        "serial", monotonically_increasing_id()
    )

    def parse_batch(batch: pa.Array) -> list:
        htmls, hosts = (
            column.cast(pa.binary()).to_pylist() for column in batch.flatten()
        )
        return list(zip(*map(_extract_page_structure, htmls, hosts)))

    source = struct("html", host.alias("host"))
    return stage(
        with_batch_columns(
            normalized, source, _PARSED_PAGE_SCHEMA, lambda: parse_batch
        ).drop("html"),
        "pages",
    )


def build_site_style_tree(parsed: DataFrame) -> DataFrame:
    """Aggregate the ``page_pruning.Node`` statistics for every ``node`` of every site.

    ``content`` and ``presentation`` are the entropies of a node's words and child sequences. They
    range from 0 (identical on all of the node's ``pages``) to 1 (different on each). A feature
    that occurs on n of m pages has entropy 1 - log(n) / log(m) and weight n.
    """
    pages = parsed.join(_find_duplicate_pages(parsed), "serial", "left_anti")
    nodes = pages.select("beside", inline(arrays_zip("nodes", "shown")))
    by_style = nodes.groupBy("nodes.node", "shown.style").agg(
        count("*").alias("n"),
        F.sum("shown.chars").alias("chars"),
        F.sum("shown.linked").alias("linked"),
        F.sum("beside").alias("beside"),
    )
    # Pack the word hash and node slot into one bigint, so each pair is counted once per page.
    packed_expr = "transform(split(lower(it.text), ' '), word -> bigint(hash(word)) << 32 | it.slot)"
    pairs_expr = f"explode(array_distinct(flatten(transform(blocks, it -> {packed_expr})))) AS pair"
    words = pages.selectExpr("nodes.node AS keys", pairs_expr)
    words = words.selectExpr(
        "keys[int(pair & 2147483647)] AS node", "int(pair >> 32) AS word"
    )
    by_word = words.groupBy("node", "word").agg(count("*").alias("holding"))

    def entropy(count_column: str) -> Column:
        n = col(count_column)
        max_entropy = log(F.sum("n"))
        # Round so that floating-point summation order cannot affect ties at the threshold.
        return F.round(
            1 - zeroifnull(try_divide(F.sum(n * log(n)), F.sum(n) * max_entropy)), 9
        )

    features = by_style.unionByName(by_word, allowMissingColumns=True)
    tree = features.groupBy("node").agg(
        F.sum("n").alias("pages"),
        *(
            (F.sum(name) / F.sum("n")).alias(name)
            for name in ("chars", "linked", "beside")
        ),
        entropy("holding").alias("content"),
        count("n").alias("styles"),
        entropy("n").alias("presentation"),
    )
    return stage(tree, "style-tree")


def _find_duplicate_pages(parsed: DataFrame) -> DataFrame:
    """Return the ``serial`` of all but the first row of each ``version``, ordered by id and URL."""
    first_serial = F.min(struct("id", "url", "serial")).serial.alias("first")
    duplicate_versions = (
        parsed.groupBy("version")
        .agg(first_serial, count("*").alias("rows"))
        .filter("rows > 1")
    )
    duplicates = parsed.join(
        stage(duplicate_versions, "copied-pages"), "version"
    ).filter("serial != first")
    return stage(duplicates.select("serial"), "copies")


def _prune_layouts(
    parsed: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    """Compute the ``kept`` mask over the nodes of each ``layout``.

    Sites have few layouts, so the result stays small enough to broadcast at scales where a
    per-page table would not.
    """

    def prune_batch(layouts: pa.Array) -> list:
        node_lists = (
            [Node(**node) for node in layout] for layout in layouts.to_pylist()
        )
        return [[compute_main_text_mask(nodes, min_importance) for nodes in node_lists]]

    layouts = parsed.select("layout", "nodes").distinct()
    layout_nodes = layouts.select("layout", posexplode("nodes")).select(
        "layout", "pos", "col.*"
    )
    joined = layout_nodes.join(tree, "node")
    node_stats = struct(*joined.drop("layout", "pos", "node").columns).alias("figures")
    sorted_stats = sort_array(collect_list(struct("pos", node_stats))).figures
    layout_stats = joined.groupBy("layout").agg(sorted_stats.alias("nodes"))
    pruned = with_batch_columns(
        layout_stats, col("nodes"), "kept array<boolean>", lambda: prune_batch
    )
    return stage(pruned.drop("nodes"), "layouts")


def _extract_page_structure(html: bytes, host: bytes | None) -> tuple:
    """Parse a page. Its nodes are the root and elements containing text, deduplicated by key."""
    source = html.decode("utf-8-sig", errors="replace")
    elements, blocks = parse_page(source, host or source)
    char_counts = Counter()
    link_char_counts = Counter()
    for block in blocks:
        char_counts[block.element.key] += len(block.text)
        link_char_counts[block.element.key] += block.linked_chars
    text_elements = {elements[0], *(block.element for block in blocks)}
    for element in reversed(elements):
        if element in text_elements:
            text_elements.add(element.parent)
    nodes = {element.key: element for element in elements if element in text_elements}
    slots = {key: slot for slot, key in enumerate(nodes)}
    node_records = [
        (key, slots[node.parent.key] if node.parent else -1, *node.marks)
        for key, node in nodes.items()
    ]
    layout_hash = stable_hash(*node_records)
    return (
        stable_hash(layout_hash, *_get_fingerprint_texts(blocks)),
        layout_hash,
        sum(len(block.text) for block in blocks if not block.element.label),
        node_records,
        [
            (element.style, char_counts[key], link_char_counts[key])
            for key, element in nodes.items()
        ],
        [(slots[block.element.key], block.text) for block in blocks],
    )


def _get_fingerprint_texts(blocks: list[Block]) -> list[str]:
    chars_by_label = Counter()
    for block in blocks:
        chars_by_label[block.element.label] += len(block.text)
    advert_labels = set()
    if any(block.element.in_article and not block.element.label for block in blocks):
        advert_labels = {
            label
            for label, size in chars_by_label.items()
            if label and size < _ADVERT_CHARS
        }
    return [block.text for block in blocks if block.element.label not in advert_labels]
