"""Prune boilerplate subtrees from a page using node statistics from its site's style tree.

A node's information score is its non-link text length times its importance, and a subtree's score
is the sum over its nodes. Boilerplate labels such as ``<nav>`` or "sidebar" are only hints:

1. Exclude labelled subtrees, unless the site statistics show that one holds the main content.
2. Find the main subtree: the smallest with the title or ``<article>`` and most of the information.
3. Within it, drop every subtree that has no important node. An ``<article>`` is kept whole, as are
   headings, paragraphs, lists and tables that are siblings of important text.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

# Controls how quickly presentation outweighs content as a node's style count grows.
_ATTENUATION = 0.9
# Prior importance of a node before any pages are compared, and the prior's weight in pages.
_PRIOR, _PRIOR_PAGES = 0.5, 2
# A labelled subtree with no title or article must outscore the rest of the page by this factor.
_LABEL_OVERRIDE_FACTOR = 4
# Share of the information that a subtree with the title or article needs to be the main subtree.
_MAIN_SHARE = 0.6


@dataclass(eq=False)
class Node:
    """An element of a page layout with site-level statistics. Sizes are mean characters per page.

    ``heading`` is the heading level (1 to 6), or 0 for other elements. ``beside`` is the amount of
    unlabelled text on the pages that contain the node.
    """

    parent: int
    is_labelled: bool
    is_article: bool
    is_box: bool
    heading: int
    pages: int
    chars: float
    linked: float
    beside: float
    content: float
    styles: int
    presentation: float
    children: list["Node"] = field(default_factory=list)
    in_article: bool = False

    def believed(self, entropy: float) -> float:
        """Smooth an observed importance towards the prior, discounting links outside headings."""
        n_compared = self.pages - 1
        non_link_ratio = 1 if self.heading else 1 - self.linked / self.chars
        return (
            non_link_ratio
            * (n_compared * entropy + _PRIOR_PAGES * _PRIOR)
            / (n_compared + _PRIOR_PAGES)
        )

    @property
    def information(self) -> float:
        return self.chars and self.chars * self.believed(self.content)

    @property
    def is_telling(self) -> bool:
        """Whether the node has text that is not known to be identical on every page."""
        return self.chars > 0 and (self.content > 0 or self.pages == 1)

    def unlabelled(self) -> list["Node"]:
        return [child for child in self.children if not child.is_labelled]

    def branch(self) -> list["Node"]:
        """Return this node and its descendants breadth-first, skipping labelled subtrees."""
        nodes = [self]
        for node in nodes:
            nodes += node.unlabelled()
        return nodes


def compute_main_text_mask(nodes: list[Node], min_importance: float) -> list[bool]:
    """Flag the nodes that hold main text. The root must be first, and parents before children."""
    for node in nodes[1:]:
        parent = nodes[node.parent]
        parent.children.append(node)
        node.in_article = node.is_article or (
            parent.in_article and not node.is_labelled
        )
    current = _find_labelled_article(nodes) or nodes[0]
    while current is not nodes[0]:
        current.is_labelled, current = False, nodes[current.parent]

    candidates = nodes[0].branch()
    headings = [node for node in candidates if node.heading and node.is_telling]
    title_level = min((node.heading for node in headings), default=0)
    titles = {node for node in headings if node.heading == title_level}
    selected = _select_important_nodes(
        _find_main_branch(candidates, titles), min_importance
    )
    return [node in selected or (node in titles and title_level == 1) for node in nodes]


def _find_labelled_article(nodes: list[Node]) -> Node | None:
    """Find the labelled subtree containing the article, if the unlabelled nodes contain none."""
    unlabelled = nodes[0].branch()
    if _score_article_signals(unlabelled) > 1:
        return None
    unlabelled_chars = sum(node.chars for node in unlabelled)
    candidates = {}
    information = sum(node.information for node in unlabelled if node.is_telling)
    for subtree in (node for node in nodes if node.is_labelled):
        signal_score = _score_article_signals(subtree.branch())
        inside = sum(node.information for node in subtree.branch() if node.is_telling)
        # Count the text the site usually has outside this subtree, so that boilerplate on an empty
        # page is not mistaken for the article.
        outside = information + _PRIOR * max(subtree.beside - unlabelled_chars, 0)
        if (
            inside > outside
            if signal_score
            else inside > _LABEL_OVERRIDE_FACTOR * outside and subtree.pages > 2
        ):
            candidates[subtree] = signal_score, inside
    return max(candidates, key=candidates.get, default=None)


def _score_article_signals(nodes: list[Node]) -> int:
    """Score the evidence that the nodes contain an article.

    Return 3 for varying body text with an ``<h1>``, 2 for body text in an ``<article>``, 1 for only
    a heading in an ``<article>``, and 0 otherwise.
    """
    informative = [node for node in nodes if node.is_telling]
    body = [node for node in informative if node.information and not node.heading]
    if body and any(node.heading == 1 for node in informative):
        return 3
    return any(node.in_article for node in informative) + any(
        node.in_article for node in body
    )


def _find_main_branch(nodes: list[Node], titles: set[Node]) -> Node:
    """Descend while a child has all article text (or else all titles) and most of the information.

    Titles are excluded from the score, otherwise a short article would be reduced to its header.
    """
    information = _aggregate_subtrees(
        nodes, sum, lambda node: 0 if node in titles else node.information
    )
    n_titles = _aggregate_subtrees(nodes, sum, lambda node: node in titles)
    n_article_nodes = _aggregate_subtrees(
        nodes, sum, lambda node: node.in_article and node.is_telling
    )
    main = root = nodes[0]

    def is_main(child: Node) -> bool:
        has_all_titles = n_titles[child] == n_titles[root] > 0
        is_dominant = information[child] > _MAIN_SHARE * information[main]
        if n_article_nodes[root]:
            return n_article_nodes[child] == n_article_nodes[root] and (
                has_all_titles or is_dominant
            )
        return has_all_titles and is_dominant

    while not main.is_article and (
        main_child := next(filter(is_main, main.unlabelled()), None)
    ):
        main = main_child
    return main


def _select_important_nodes(main: Node, min_importance: float) -> set[Node]:
    """Select the nodes to keep from the main subtree.

    Repeated text, such as a standard heading, is boosted if its parent's presentation varies.
    """
    nodes = main.branch()
    importance = {
        node: node.believed(node.content) if node.chars else 0 for node in nodes
    }
    information = sum(node.information for node in nodes)
    mean_importance = sum(node.information * importance[node] for node in nodes) / (
        information or 1
    )
    for parent in nodes:
        content_weight = _ATTENUATION**parent.styles
        for node in (
            child for child in parent.unlabelled() if child.chars and not child.is_box
        ):
            composite = (
                content_weight * node.content
                + (1 - content_weight) * parent.presentation
            )
            importance[node] = max(importance[node], node.believed(composite))

    def is_important(node: Node) -> bool:
        meets_threshold = (
            round(importance[node] - min_importance * mean_importance, 9) >= 0
        )
        return (meets_threshold and importance[node] > 0) or (
            node.in_article and node.is_telling
        )

    has_important_node = _aggregate_subtrees(nodes, any, is_important)
    selected = set()
    stack = [main]
    while stack:
        node = stack.pop()
        flow_children = [child for child in node.unlabelled() if not child.is_box]
        is_body_text = node.parent >= 0 and any(
            map(is_important, [node, *flow_children])
        )
        if node.is_article or is_body_text or is_important(node):
            selected.add(node)
        for child in node.unlabelled():
            if node.is_article or (is_body_text and not child.is_box):
                selected.update(child.branch())
            elif has_important_node[child]:
                stack.append(child)
    return selected


def _aggregate_subtrees(
    nodes: list[Node], agg_fn: Callable, value_fn: Callable[[Node], float]
) -> dict:
    """Map each node to the aggregate of its own value and those of its descendants."""
    aggregates = {}
    for node in reversed(nodes):
        aggregates[node] = agg_fn(
            [value_fn(node), *(aggregates[child] for child in node.unlabelled())]
        )
    return aggregates
