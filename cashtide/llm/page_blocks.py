"""Parse an HTML page into block elements and text, with keys that match across a site's pages."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their role in text extraction. Runs of flow blocks share one tree node.
FLOW_TAGS = {
    *"p li dt dd h1 h2 h3 h4 h5 h6 pre blockquote figcaption caption summary".split()
}
BOX_TAGS = {
    *"div section article main header footer nav aside form dialog menu center td th".split()
}
CONTAINER_TAGS = {
    *BOX_TAGS,
    *"ul ol dl table thead tbody tfoot tr figure details fieldset hgroup address".split(),
}
NON_CONTENT_TAGS = {
    *"script style title noscript template svg iframe button select textarea".split()
}
VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "dialog", "menu"}
BOILERPLATE_WORDS = {
    *"nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer".split(),
    *"contentinfo sidebar complementary related share social newsletter subscribe".split(),
    *"cookie cookies consent notice popup modal dialog banner".split(),
    *"ad ads advert adverts advertisement sponsored promo comment comments replies".split(),
}
# Class prefixes that describe the page rather than the element, e.g. "has-sidebar", "tag-social".
STATE_WORDS = {"has", "no", "with", "is", "tag", "category"}

_BLOCK_TAGS = FLOW_TAGS | CONTAINER_TAGS
_HEADING_RANKS = {f"h{rank}": rank for rank in range(1, 7)}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """A block-level HTML element. ``key`` and ``style`` are set after the page is parsed.

    ``look`` is the element's signature: its tag plus its class, role and id labels. ``label`` is
    the nearest element marked as boilerplate (itself or an ancestor), or None.
    """

    tag: str
    look: str
    parent: "Element | None" = None
    label: "Element | None" = None
    in_article: bool = False
    in_main: bool = False
    children: list["Element"] = field(default_factory=list)
    key: int = 0
    style: int = 0

    @property
    def marks(self) -> tuple[bool, bool, bool, int]:
        """The boilerplate, article and layout box flags, and the heading level (0 if none)."""
        tag = self.tag
        return (
            self.label is self,
            tag == "article",
            tag in BOX_TAGS,
            _HEADING_RANKS.get(tag, 0),
        )

    def open(
        self, tag: str, signature: str, role: str | None, is_boilerplate: bool
    ) -> "Element":
        """Append and return a child. A header outside an article or main element is boilerplate."""
        in_article = self.in_article or tag == "article"
        is_main = "main" in (tag, role)
        child = Element(
            tag, signature, self, self.label, in_article, self.in_main or is_main
        )
        is_banner = tag == "header" and not (in_article or self.in_main)
        if not is_main and (is_boilerplate or is_banner or tag in BOILERPLATE_TAGS):
            child.label = child
        self.children.append(child)
        return child


@dataclass(frozen=True)
class Block:
    element: Element
    text: str
    linked_chars: int


def stable_hash(*parts: object) -> int:
    return xxh3_64_intdigest("\0".join(map(str, parts)).encode()) - (1 << 63)


def parse_page(html: str, site: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements and text blocks in document order, tolerating malformed HTML.

    An element's key hashes its path from the site root, and its style hashes the sequence of its
    children's signatures. Sibling containers with the same signature are distinguished by their
    position and count.
    """
    reader = _BlockReader()
    reader.feed(html)
    # If the page is truncated inside a tag or comment, close() would emit that markup as text.
    if not _MARKUP.match(reader.rawdata):
        reader.close()
    reader.end_block()
    reader.elements[0].key = stable_hash(site)
    for element in reader.elements:
        if element.children:
            signatures = [child.look for child in element.children]
            element.style = stable_hash(
                *(signature for signature, _ in groupby(signatures))
            )
            totals, seen = Counter(signatures), Counter()
            for child in element.children:
                seen[child.look] += 1
                position = (
                    ()
                    if child.tag in FLOW_TAGS
                    else (seen[child.look], totals[child.look])
                )
                child.key = stable_hash(element.key, child.look, *position)
    return reader.elements, reader.blocks


class _BlockReader(HTMLParser):
    """Collect block elements and text. Plain inline tags are untracked and need not be closed."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("body", "body")]
        self.blocks = []
        # Stack of open tags as (tag, element that receives its text, whether the text is visible).
        self._open = [("", self.elements[0], True)]
        self._open_counts = Counter()
        self._pieces, self._linked_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.handle_data(" ")
            return
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1][0])
        elif tag == "a":
            self.handle_endtag("a")

        _, element, visible = self._open[-1]
        attributes = dict(attrs)
        labels = _labels(tag, attributes)
        # Inside code blocks, classes such as "comment" are only used for syntax highlighting.
        is_boilerplate = not self._open_counts["pre"] and any(
            words[0] not in STATE_WORDS and BOILERPLATE_WORDS.intersection(words)
            for words in labels
        )
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        if (
            hidden
            or tag in NON_CONTENT_TAGS
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        ):
            visible = False
        elif visible and tag in _BLOCK_TAGS:
            self.end_block()
            signature = ".".join([tag, *sorted(map("-".join, labels))])
            element = element.open(
                tag, signature, attributes.get("role"), is_boilerplate
            )
            self.elements.append(element)
        elif visible and tag != "a":
            return
        self._open.append((tag, element, visible))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None if self._open_counts[tag] else tag
        while closed_tag != tag:
            if self._open[-1][1] is not self._open[-2][1]:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._open_counts[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._pieces.append(data)
            if self._open_counts["a"]:
                self._linked_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open[-1][1], text, min(self._linked_chars, len(text)))
            )
        self._pieces, self._linked_chars = [], 0


def _labels(tag: str, attributes: dict) -> list[list[str]]:
    """Tokenise each class, role and id into lowercase words.

    Digits and the ids of non-containers, such as headings, are ignored because they vary by page.
    """
    names = ("class", "role", "id") if tag in CONTAINER_TAGS else ("class", "role")
    labels = " ".join(attributes.get(name) or "" for name in names)
    tokenized = (
        [word.lower() for word in _LABEL_WORD.findall(label)]
        for label in labels.split()
    )
    return [words for words in tokenized if words]
