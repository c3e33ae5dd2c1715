"""Convert an HTML page to lines of plain text, with blank lines representing the markup between blocks.

All visible text is retained. Tags and class names only determine the spacing between lines and the weight of each
line; the distribution of the weighted lengths is then used to locate the article.
"""

from __future__ import annotations

import html
import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"blockquote", "p", "pre"}
_OPTIONAL_END_TAGS = frozenset("dd dt li td th".split())
# Number of blank lines inserted at a box boundary.
_GAP_LINES_BY_TAG = {
    "section": 1,
    "center": 1,
    "div": 2,
    "td": 2,
    "main": 3,
    "article": 3,
}
_BLOCK_TAGS = frozenset(
    """address aside body br caption details dialog dl fieldset figcaption figure footer form header hgroup hr html
    menu nav ol summary table tr ul""".split()
).union(_PROSE_TAGS, _OPTIONAL_END_TAGS, _GAP_LINES_BY_TAG)

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog announcement aside banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright
    dialog disclaimer discussion disqus feedback foot footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice notification pager pagination paywall popup promo rail recommended related replies reply respond
    responses search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar topnav
    widget""".split()
)
_LABEL_ATTRIBUTES = ("class", "id", "role", "itemprop")
_HEADER_WORDS = frozenset({"header", "head"})
_ARTICLE_WORDS = frozenset("article articles entry post posts stories story".split())
# Generic words that only describe a box's position or layout.
_NEUTRAL_WORDS = _ARTICLE_WORDS.union(
    """area bar block body bottom box buttons container content form global inline inner item left links list main outer
    page panel primary right secondary section site slot text top unit wrap wrapper""".split()
)

# Line weights: penalize each enclosing boilerplate box, boost article text, and count a headline as a full sentence.
_BOILERPLATE_WEIGHT = 1 / 16
_ARTICLE_WEIGHT = 3
_SENTENCE_CHARS = 80
# Consecutive link-dense lines are treated as a menu, with zero weight, once they total ``_MIN_MENU_LINKS`` links.
_MAX_LINK_DENSITY = 2 / 3
_MIN_MENU_LINKS = 3

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Class names such as has-sidebar or category-social describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:\S*-)?(?:has|with|no|category|tag)-\S*"
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. Eight digits are enough to exceed the Unicode range.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{0,8})[0-9]*")


@dataclass(eq=False, slots=True)
class LayoutBox:
    """A container in the page layout, spanning the lines in ``[start, stop)``.

    ``is_furniture`` marks a boilerplate box, and ``discounts`` counts the boilerplate boxes among this box and its
    ancestors. ``is_aside`` is true if any of those is boilerplate by its tag, not just its attributes. ``is_story`` is
    true if the tag or attributes identify the box as an article.
    """

    parent: LayoutBox | None = None
    tag: str = ""
    signature: str = ""
    in_article: bool = False
    is_furniture: bool = False
    is_site_header: bool = False
    is_story: bool = False
    is_aside: bool = False
    has_headline: bool = False
    wraps_article: bool = False
    last_child: LayoutBox | None = None
    longest_line: int = 0
    discounts: int = 0
    level: int = 0
    edge_lines: int = 0
    start: int = sys.maxsize
    stop: int = 0


@dataclass(slots=True)
class Line:
    """A line of text. ``length`` is its weighted length; ``links`` is its link count if it is link-dense, else 0."""

    text: str = ""
    box: LayoutBox | None = None
    is_headline: bool = False
    links: int = 0
    length: float = 0


@dataclass(frozen=True, slots=True)
class _Element:
    """An open element and its inherited state. ``block`` is the stack index of the innermost open block element."""

    tag: str
    box: LayoutBox
    block: int = 0
    is_unseen: bool = False
    in_link: bool = False


def extract_lines(page: str, max_gap: int) -> list[Line]:
    """Return one line per block of visible text, with up to ``max_gap`` blank lines between different boxes."""
    parser = _LayoutParser()
    for text, markup in _tokens(page):
        if text:
            parser.add_text(text)
        if markup and markup["tag"]:
            if markup["end"]:
                parser.close(markup["tag"].lower())
            else:
                parser.open(markup["tag"].lower(), markup["attributes"])
    parser.end_line()
    _resolve_boilerplate_boxes(parser.boxes, max_gap)
    _assign_weighted_lengths(parser.lines)
    return _insert_blank_lines(parser.lines, parser.boxes, max_gap)


def _tokens(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield ``(preceding text, markup)`` for each tag or comment, skipping raw-text elements such as scripts."""
    position = 0
    while markup := _MARKUP_PATTERN.search(page, position):
        text = page[position : markup.start()]
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if (
            tag in _RAW_TEXT_TAGS
            and not markup["end"]
            and not markup["attributes"].endswith("/")
        ):
            end_tag = re.compile(
                rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE
            ).search(page, position)
            markup, position = None, end_tag.end()
        yield text, markup
    yield page[position:], None


class _LayoutParser:
    """Tracks the stack of open elements, tolerating missing or unmatched end tags as browsers do."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self.boxes = [LayoutBox()]
        self._stack = [_Element("", self.boxes[0])]
        self._open_at: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._link_chars = self._links = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.is_unseen:
            self._texts.append(
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
                if "&" in text
                else text
            )
            self._link_chars += len(self._texts[-1].strip()) if element.in_link else 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
            if (
                tag in _OPTIONAL_END_TAGS
                and self._stack[self._stack[-1].block].tag in _OPTIONAL_END_TAGS
            ):
                self._unwind(self._stack[-1].block)
        if tag not in _VOID_TAGS and (tag == "a" or not raw_attributes.endswith("/")):
            self._open_at[tag].append(len(self._stack))
            self._stack.append(self._child(tag, raw_attributes))
            self._links += tag == "a"

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        open_indices = self._open_at[tag]
        if open_indices and (
            tag in _BLOCK_TAGS
            or tag in _CONTROL_TAGS
            or open_indices[-1] > self._stack[-1].block
        ):
            self._unwind(open_indices[-1])

    def end_line(self) -> None:
        text = " ".join("".join(self._texts).split())
        link_chars = self._link_chars
        n_links = self._links
        self._texts, self._link_chars, self._links = [], 0, 0
        if not text:
            return
        block = self._stack[self._stack[-1].block]
        box = (
            block.box.parent if block.tag == block.box.signature == "div" else block.box
        )
        is_link_dense = link_chars > _MAX_LINK_DENSITY * (len(text) - text.count(" "))
        self.lines.append(
            Line(text, box, block.tag == "h1", max(n_links, 1) if is_link_dense else 0)
        )
        box.has_headline |= block.tag == "h1"
        box.longest_line = max(box.longest_line, len(text) - link_chars)
        if box.parent and not box.is_furniture:
            box.parent.last_child = box

    def _unwind(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._open_at[self._stack.pop().tag].pop()

    def _child(self, tag: str, raw_attributes: str) -> _Element:
        parent = self._stack[-1]
        block_idx = len(self._stack) if tag in _BLOCK_TAGS else parent.block
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        if (
            parent.is_unseen
            or is_hidden
            or tag in _CONTROL_TAGS
            or (tag == "label" and self._open_at["form"])
        ):
            return _Element(tag, parent.box, block_idx, is_unseen=True)
        box = (
            self._box(tag, attributes, parent.box) if tag in _BLOCK_TAGS else parent.box
        )
        return _Element(
            tag,
            box,
            block_idx,
            in_link="href" in attributes if tag == "a" else parent.in_link,
        )

    def _box(
        self, tag: str, attributes: dict[str, str], parent: LayoutBox
    ) -> LayoutBox:
        """Get or create the layout box for a block element.

        Elements inside an article share its box unless they are boilerplate. An element with the same distinctive
        signature as its previous sibling reuses that sibling's box.
        """
        word_sets = (
            []
            if tag in _HEADING_TAGS or tag in ("html", "body", "main")
            else _tokenize_attributes(attributes)
        )
        is_comment = tag == "article" and parent.in_article and parent.has_headline
        has_article_label = any(words & _ARTICLE_WORDS for words in word_sets)
        is_site_header = (
            tag == "header" or _matches_labels(word_sets, _HEADER_WORDS)
        ) and not (parent.in_article or self._open_at["main"] or has_article_label)
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or tag == "form"
            or is_site_header
            or _matches_labels(word_sets, _BOILERPLATE_WORDS)
        )
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        signature = " ".join(
            filter(None, (tag, *map(attributes.get, _LABEL_ATTRIBUTES)))
        )
        if not (is_boilerplate or is_comment):
            if (
                parent.in_article
                or tag not in _GAP_LINES_BY_TAG
                or (tag == "section" and parent.has_headline)
            ):
                return parent
            is_distinctive = signature != tag or (parent.has_headline and parent.parent)
            if (
                not is_article
                and is_distinctive
                and parent.last_child
                and parent.last_child.signature == signature
            ):
                return parent.last_child
        box_tag = "aside" if is_comment else tag
        in_article = parent.in_article or is_article
        is_boilerplate = is_boilerplate or is_comment
        is_story = is_article or has_article_label
        self.boxes.append(
            LayoutBox(
                parent,
                box_tag,
                signature,
                in_article,
                is_boilerplate,
                is_site_header,
                is_story,
            )
        )
        return self.boxes[-1]


def _tokenize_attributes(attributes: dict[str, str]) -> list[set[str]]:
    """Split each class name, id, role and itemprop into a set of lowercase words."""
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(filter(None, map(attributes.get, _LABEL_ATTRIBUTES)))
    )
    return [
        {word.lower() for word in _LABEL_WORD_PATTERN.findall(name)}
        for name in names.split()
    ]


def _matches_labels(word_sets: list[set[str]], labels: frozenset[str]) -> bool:
    """Check whether most informative words in any set are labels, as in ``comment-list`` but not ``related-work``."""
    return any(
        len(words & labels)
        > sum(len(word) > 2 for word in words - labels - _NEUTRAL_WORDS)
        for words in word_sets
    )


def _resolve_boilerplate_boxes(boxes: list[LayoutBox], max_gap: int) -> None:
    """Finalize each box's boilerplate status, nesting level and boundary gap.

    A box that wraps the headline is not boilerplate, regardless of its attributes. A site header only qualifies for
    this exemption if it also contains a lead paragraph.
    """
    for box in reversed(boxes[1:]):
        may_wrap = box.tag not in _BOILERPLATE_TAGS and (
            not box.is_site_header or box.longest_line >= _SENTENCE_CHARS
        )
        box.wraps_article = may_wrap and (
            box.wraps_article or box.has_headline or box.tag == "main"
        )
        box.parent.wraps_article |= box.wraps_article
        box.parent.longest_line = max(box.parent.longest_line, box.longest_line)
    for box in boxes[1:]:
        box.is_furniture &= not box.wraps_article
        box.discounts, box.level = (
            box.parent.discounts + box.is_furniture,
            box.parent.level + 1,
        )
        box.is_aside = box.parent.is_aside or (
            box.is_furniture and (box.tag in _BOILERPLATE_TAGS or box.tag == "header")
        )
        if box.is_furniture or (box.has_headline and not box.parent.in_article):
            box.edge_lines = max_gap
        elif not box.parent.in_article:
            box.edge_lines = _GAP_LINES_BY_TAG.get(box.tag, 0)


def _assign_weighted_lengths(lines: list[Line]) -> None:
    for (box, _), run in groupby(lines, key=lambda line: (line.box, line.links > 0)):
        run = list(run)
        is_article_content = box.in_article and not box.is_furniture
        is_menu = (
            not is_article_content
            and sum(line.links for line in run) >= _MIN_MENU_LINKS
        )
        weight = _BOILERPLATE_WEIGHT**box.discounts * (
            _ARTICLE_WEIGHT if is_article_content else 1
        )
        for line in run:
            line.is_headline &= not box.discounts
            n_chars = (
                max(len(line.text), _SENTENCE_CHARS)
                if line.is_headline
                else 0 if is_menu else len(line.text)
            )
            line.length = weight * n_chars


def _insert_blank_lines(
    lines: list[Line], boxes: list[LayoutBox], max_gap: int
) -> list[Line]:
    """Insert blank lines at box boundaries and set each box's ``start`` and ``stop`` to its resulting line range."""
    padded: list[Line] = []
    for line in lines:
        if padded:
            padded += [Line()] * _gap_between_boxes(padded[-1].box, line.box, max_gap)
        line.box.start, line.box.stop = (
            min(line.box.start, len(padded)),
            len(padded) + 1,
        )
        padded.append(line)
    for box in reversed(boxes[1:]):
        box.parent.start, box.parent.stop = min(box.parent.start, box.start), max(
            box.parent.stop, box.stop
        )
    return padded


def _gap_between_boxes(box_a: LayoutBox, box_b: LayoutBox, max_gap: int) -> int:
    gap = 0
    while box_a is not box_b and gap < max_gap:
        if box_a.level < box_b.level:
            box_a, box_b = box_b, box_a
        gap, box_a = gap + box_a.edge_lines, box_a.parent
    return min(gap, max_gap)
