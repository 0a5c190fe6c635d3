"""Parse the block elements of web pages into an array-backed DOM forest and extract per-node features."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np

from skillgrade.llm.arrays import changes
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

# HTML tags grouped by their role in text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS.union(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_DOCUMENT_TAGS = frozenset("html head body".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in tag names and class, id and role attributes, grouped by the page region they indicate.
_HINT_KEYWORDS = {
    "content": "article blog body content copy entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination toc toolbar topnav",
    "header": "hdr head header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising promo promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comment": "cmt comment comments discussion disqus feedback replies reply respond responses",
    "teaser": "popular recommended related share sharing social tags teaser trending",
    "byline": "author byline meta",
}
_TAG_GROUPS = {
    "landmark": {"article", "main"},
    "headline": {"h1"},
    "heading": _HEADING_TAGS,
    "paragraph": {"p"},
    "list": {"ul", "ol", "dl", "li", "dt", "dd"},
    "table": {"table", "thead", "tbody", "tr", "td", "th", "caption"},
    "inset": {"blockquote", "pre", "figure", "figcaption"},
    "bare_text": {""},
}
# Generic layout words that accompany the keywords above in region names but carry no signal on their own.
_LAYOUT_WORDS = """area articles bar block bottom box buttons col column container global holder inner item items left
    links list outer page panel posts primary right secondary section site slot stories thread top unit wrap wrapper"""
_FLAGS = {
    name: 1 << bit
    for bit, name in enumerate(
        [*_HINT_KEYWORDS, *_TAG_GROUPS, "part_by_id", "topic_by_id"]
    )
}
_WORD_FLAGS = {
    word: _FLAGS[name]
    for name, words in _HINT_KEYWORDS.items()
    for word in words.split()
}
_TAG_FLAGS = {
    tag: _WORD_FLAGS.get(tag, 0)
    + sum(_FLAGS[name] for name, tags in _TAG_GROUPS.items() if tag in tags)
    for tag in _BLOCK_TAGS | {""}
}
_BOILERPLATE_MASK = sum(_FLAGS[name] for name in _HINT_KEYWORDS if name != "content")

_PART_WORDS = frozenset([*_WORD_FLAGS, *_LAYOUT_WORDS.split()]) - {
    "discussion",
    "feedback",
}
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def _attribute_flags(tag: str, attribute: str, value: str) -> int:
    """Return the flag bitmask for the keywords in an attribute value.

    A class describes an element's role, but an id is just as often a topic anchor, such as "side-effects".
    An id counts as a page region only if all its words are in ``_PART_WORDS`` and the element is not a heading.
    Headings are never flagged as a page header, whatever their attributes.
    """
    words = {word.lower() for word in _ATTRIBUTE_WORD.findall(value)}
    flags = sum({_WORD_FLAGS.get(word, 0) for word in words})
    if attribute == "id" and flags & _BOILERPLATE_MASK:
        return (
            flags | _FLAGS["part_by_id"]
            if words <= _PART_WORDS and tag not in _HEADING_TAGS
            else _FLAGS["topic_by_id"]
        )
    return flags & ~_FLAGS["header"] if tag in _HEADING_TAGS else flags


class _PageParser(HTMLParser):
    """Appends one page's nodes to ``forest`` in document order, omitting elements with no text.

    As in a browser, a block closes an open paragraph, an end tag closes any open descendants, and unmatched end tags
    are ignored. A single line break is whitespace, and two consecutive breaks end a block.
    """

    def __init__(self, forest: "Forest"):
        super().__init__()
        self._forest = forest
        self._blocks = [("", forest.open(None, 0))]
        self._open: list[tuple[str, bool]] = []
        self._n_open = Counter()
        self._n_unread = self._link_chars = 0
        self._pending: list[str] = []
        self._after_break = False

    def read(self, html: str) -> None:
        # Marked sections and overlong numeric references are meaningless in HTML but crash the standard parser.
        self.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html.replace("<![", "<!_[")))
        self.close()
        while self._open:
            self._close()
        self._end_block()

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self._forest.n_controls[self._blocks[-1][1]] += 1
        if tag in ("br", "hr") and not self._n_unread:
            if tag == "hr" or self._after_break:
                self._flush()
            self._pending.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return

        flags = _TAG_FLAGS.get(tag, 0)
        is_skipped = tag in _SKIPPED_TAGS
        for name, value in attributes:
            if name in ("class", "id", "role", "itemprop", "aria-label"):
                flags |= _attribute_flags(tag, name, value or "")
            elif (
                name == "hidden"
                or name == "style"
                and _INVISIBLE_STYLE.search(value or "")
            ):
                is_skipped = True
        if tag in _BLOCK_TAGS:
            while self._blocks[-1][0] == "p" or self._blocks[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._flush()
            self._blocks.append((tag, self._forest.open(self._blocks[-1][1], flags)))
        self._open.append((tag, is_skipped))
        self._n_open[tag] += 1
        self._n_unread += is_skipped

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS:
            if self._n_open[tag]:
                while self._close() != tag:
                    pass
            elif tag == "p":
                self._flush()
        elif self._n_open[tag]:
            while self._open[-1][0] not in _BLOCK_TAGS and self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._n_unread:
            self._pending.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._n_open["a"]:
                self._link_chars += len(data)

    def _close(self) -> str:
        tag, is_skipped = self._open.pop()
        self._n_open[tag] -= 1
        self._n_unread -= is_skipped
        if tag in _BLOCK_TAGS:
            self._end_block()
        return tag

    def _end_block(self) -> None:
        self._flush(is_last=True)
        self._forest.close(self._blocks.pop()[1])

    def _flush(self, is_last: bool = False) -> None:
        """Flush buffered text to the current block if it is the block's only content, otherwise to a new child."""
        text = " ".join("".join(self._pending).split())
        if text:
            forest, node = self._forest, self._blocks[-1][1]
            if not (is_last and node == len(forest.texts) - 1):
                node = forest.open(node, _TAG_FLAGS[""])
            forest.texts[node], forest.link_chars[node] = text, min(
                self._link_chars, len(text)
            )
        self._pending, self._link_chars = [], 0


class Forest:
    """The DOM nodes of a batch of pages. The subtree of node ``i`` is ``i:ends[i]``, and only leaves have text.

    Each page has one root, which is its own parent.
    """

    def __init__(self, pages: Iterable[str]):
        self.parents = []
        self.ends = []
        self.flags = []
        self.texts = []
        self.link_chars = []
        self.n_controls = []
        self.roots = []
        for html in pages:
            self.roots.append(len(self.parents))
            _PageParser(self).read(html)

    def open(self, parent: int | None, flags: int) -> int:
        node = len(self.parents)
        self.parents.append(node if parent is None else parent)
        self.ends.append(node + 1)
        self.flags.append(flags)
        self.texts.append("")
        self.link_chars.append(0)
        self.n_controls.append(0)
        return node

    def close(self, node: int) -> None:
        self.ends[node] = len(self.parents)
        if (
            self.ends[node] == node + 1
            and not self.texts[node]
            and self.parents[node] != node
        ):
            self.n_controls[self.parents[node]] += self.n_controls[node]
            for column in (
                self.parents,
                self.ends,
                self.flags,
                self.texts,
                self.link_chars,
                self.n_controls,
            ):
                column.pop()

    def features(self) -> np.ndarray:
        """Return one feature row per node, covering tag and attribute hints, subtree, position, siblings and ancestors."""
        parent, end, flags = (
            np.array(self.parents),
            np.array(self.ends),
            np.array(self.flags),
        )
        node = np.arange(len(parent))
        root = np.repeat(self.roots, end[self.roots] - self.roots)

        def prefix_sum(values: np.ndarray) -> np.ndarray:
            return np.append(0, np.cumsum(values))

        def subtree_sum(values: np.ndarray) -> np.ndarray:
            totals = prefix_sum(values)
            return totals[end] - totals[:-1]

        def path_sum(values: np.ndarray) -> np.ndarray:
            return np.cumsum(values - np.bincount(end, values)[:-1])

        def child_sum(values: np.ndarray) -> np.ndarray:
            return np.bincount(parent, values * (parent != node), len(node))

        def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return numerator / np.maximum(denominator, 1)

        node_chars = np.array([len(text) for text in self.texts])
        node_link_chars = np.array(self.link_chars)
        n_chars = subtree_sum(node_chars)
        n_blocks = subtree_sum(node_chars > 0)
        link_density = safe_divide(subtree_sum(node_link_chars), n_chars)
        page_fraction = safe_divide(n_chars, n_chars[root])
        text_density = safe_divide(n_chars, n_blocks)
        n_controls = subtree_sum(np.array(self.n_controls))

        # Treat an ambiguous id as a page region rather than a topic if its element looks like a form or is mostly links.
        is_ambiguous = flags & _FLAGS["topic_by_id"] != 0
        for region, is_match in (
            ("form", 2 * n_controls >= n_blocks),
            ("teaser", link_density > 0.5),
        ):
            flags = np.where(
                is_ambiguous & is_match,
                flags & ~_FLAGS["topic_by_id"] | _FLAGS[region],
                flags,
            )
        has_flag = {name: flags & flag != 0 for name, flag in _FLAGS.items()}
        is_boilerplate = flags & _BOILERPLATE_MASK != 0
        n_headlines = subtree_sum(has_flag["headline"])

        # A boilerplate hint on an element containing the headline or a landmark describes the layout, not the element.
        is_excluded = (
            is_boilerplate
            & (n_headlines == 0)
            & ((subtree_sum(has_flag["landmark"]) == 0) | has_flag["comment"])
        )
        node_prose = (node_chars - node_link_chars) * (path_sum(is_excluded) == 0)
        subtree_prose = subtree_sum(node_prose)
        child_prose = child_sum(node_prose)
        prose_fraction = safe_divide(subtree_prose, subtree_prose[root])
        prose_order = np.lexsort((-child_prose, root))
        is_densest = np.zeros(len(node), bool)
        is_densest[prose_order[changes(root[prose_order])]] = True

        n_children = child_sum(np.ones(len(node)))
        next_sibling = np.where(end < end[parent], end, node)
        previous_sibling = node.copy()
        previous_sibling[next_sibling[next_sibling != node]] = node[
            next_sibling != node
        ]
        indicator_masks = (
            has_flag["headline"],
            has_flag["landmark"],
            has_flag["content"],
            is_boilerplate,
            is_excluded,
            is_densest,
        )
        subtree_features = (
            link_density,
            page_fraction,
            prose_fraction,
            text_density,
            n_controls,
            n_headlines,
            n_children,
        )
        columns = [
            *has_flag.values(),
            is_boilerplate,
            *subtree_features,
            n_chars,
            n_blocks,
            safe_divide(n_chars, end - node),
            safe_divide(child_prose, subtree_prose[root]),
            safe_divide(subtree_sum(node_link_chars > 0), n_blocks),
            safe_divide(
                subtree_sum(
                    np.array([text.endswith((".", "!", "?")) for text in self.texts])
                ),
                n_blocks,
            ),
            path_sum(np.ones(len(node))),
            path_sum((link_density > 0.5) & (n_headlines == 0)),
            *(
                aggregate(mask)
                for mask in indicator_masks
                for aggregate in (subtree_sum, path_sum)
            ),
            *(
                prefix_sum(mask)[node] - prefix_sum(mask)[root]
                for mask in (has_flag["headline"], is_densest)
            ),
            path_sum(n_headlines == 0),
            path_sum(subtree_sum(is_densest) == 0),
            subtree_sum(has_flag["landmark"])[root],
            n_headlines[root],
            safe_divide(
                prefix_sum(node_chars)[node] - prefix_sum(node_chars)[root],
                n_chars[root],
            ),
            safe_divide(
                prefix_sum(node_chars)[end[root]] - prefix_sum(node_chars)[end],
                n_chars[root],
            ),
            *(values[parent] for values in subtree_features),
            safe_divide(n_chars, n_chars[parent]),
            child_sum(has_flag["paragraph"])[parent],
            child_sum(has_flag["headline"])[parent],
            *(
                safe_divide(child_sum(has_flag[tag_group]), n_children)
                for tag_group in ("heading", "paragraph")
            ),
            *(
                np.where(sibling == node, -1, values[sibling])
                for sibling in (previous_sibling, next_sibling)
                for values in (link_density, prose_fraction, has_flag["paragraph"])
            ),
        ]
        return np.stack(columns, axis=1, dtype=np.float32)
