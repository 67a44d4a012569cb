"""Parse HTML into text blocks and compute features from each block and its neighbours."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape
from itertools import count
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("p blockquote pre li dd dt".split())
# Blocks nested in these tags share a flow id with the surrounding blocks.
IN_FLOW_TAGS = frozenset(
    "blockquote dd dl figure li ol table tbody tfoot thead tr ul".split()
)

# Tags, roles and class or id tokens that identify boilerplate and main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner bio breadcrumb breadcrumbs "
    "byline comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "discussion foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply search share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|(?P<raw>{'|'.join(RAW_TEXT_TAGS)})(?![^\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    rf"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Names such as "has-sidebar" or "tag-cookies" describe the content and do not indicate boilerplate.
_QUALIFIER = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

FURNITURE = "furniture"
UNMARKED = "unmarked"
CONTENT = "content"
ARTICLE = "article"
# Headers and forms are also boilerplate unless they wrap the page's main content.
_WRAPPER, _UNREAD = "wrapper", "unread"


class Block(NamedTuple):
    """A span of text between block-level tags.

    ``region`` is the label derived from its ancestors, and ``flow`` identifies its container.
    """

    text: str
    words: int
    link_words: int
    tag: str
    region: str
    flow: int


class _Element(NamedTuple):
    tag: str
    block_tag: str
    region: str
    in_link: bool
    flow: int
    inner_flow: int


def _extract_name_parts(attributes: dict[str, str]) -> set[str]:
    labels = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return {part.lower() for part in _NAME_PART.findall(_QUALIFIER.sub("", labels))}


def _classify_region(tag: str, attributes: dict[str, str], parent_region: str) -> str:
    is_hidden = "hidden" in attributes or _INVISIBLE.search(attributes.get("style", ""))
    if parent_region == _UNREAD or tag in IGNORED_TAGS or is_hidden:
        return _UNREAD
    if tag in ("html", "body"):
        return parent_region
    if tag == "main" or attributes.get("role") == "main":
        return CONTENT
    names = _extract_name_parts(attributes) if attributes else set()
    if (
        parent_region == FURNITURE
        or tag in BOILERPLATE_TAGS
        or names & BOILERPLATE_NAMES
    ):
        return FURNITURE
    if tag == "form" or (parent_region != ARTICLE and "header" in (tag, *names)):
        return (
            CONTENT if tag != "form" and names & CONTENT_NAMES - {"main"} else _WRAPPER
        )
    if tag == "article" or parent_region == ARTICLE:
        return ARTICLE
    return CONTENT if tag in BLOCK_TAGS and names & CONTENT_NAMES else parent_region


class _BlockParser:
    """Tracks the stack of open elements and collects text blocks, tolerating malformed HTML."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.open = [_Element("", "body", UNMARKED, False, 0, 0)]
        self.flows = count(1)
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[tuple[str, _Element]] = []

    def text(self, text: str) -> None:
        if text and self.open[-1].region != _UNREAD:
            self.pieces.append((unescape(text), self.open[-1]))

    def start(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in BLOCK_TAGS
        enclosing_tag = self.open[-1].block_tag
        if is_block:
            self.end_block()
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in ("li", "dd", "dt", "td", "th")
            ):
                self.end(enclosing_tag)
        elif tag == "br":
            self.text(" ")
        elif tag == "a":
            self.end("a")
        if (
            tag in VOID_TAGS
            or raw_attrs.endswith((" /", '"/', "'/"))
            or raw_attrs == "/"
        ):
            return
        parent = self.open[-1]
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        in_link = parent.in_link or (tag == "a" and "href" in attrs)
        block_tag, flow = (
            (tag, parent.inner_flow) if is_block else (parent.block_tag, parent.flow)
        )
        inner_flow = (
            next(self.flows)
            if is_block and tag not in IN_FLOW_TAGS
            else parent.inner_flow
        )
        region = _classify_region(tag, attrs, parent.region)
        self.open.append(_Element(tag, block_tag, region, in_link, flow, inner_flow))
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None if self.open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1

    def end_block(self) -> None:
        pieces, self.pieces = self.pieces, []
        if words := "".join([text for text, _ in pieces]).split():
            parents = [element for text, element in pieces if not text.isspace()]
            regions = [
                elem.region
                for elem in parents
                if elem.region not in (FURNITURE, _WRAPPER)
            ]
            link_words = sum(
                len(text.split()) for text, element in pieces if element.in_link
            )
            counts = len(words), min(link_words, len(words))
            markup = (
                parents[0].block_tag,
                regions[0] if regions else FURNITURE,
                parents[0].flow,
            )
            self.blocks.append(Block(" ".join(words), *counts, *markup))


def extract_text_blocks(html: str) -> list[Block]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(html):
        parser.text(html[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.end(markup["tag"].lower())
        elif markup["tag"]:
            parser.start(markup["tag"].lower(), markup["attributes"])
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks


FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "is_prose",
    "is_furniture",
    "zone",
    "flow_weight",
    "flow_links",
)


def compute_block_features(blocks: Sequence[Block]) -> list[tuple[float, ...]]:
    """Compute the ``FEATURES`` for each block of one page.

    ``zone`` is 1 inside the page's most specific content markup and -1 outside it. It is 0 on pages
    without content markup, where classification relies on text features alone.

    A flow is a group of sibling blocks. ``flow_weight`` is the flow's non-link word count relative
    to the page maximum; a flow with an ``h1`` and additional text is weighted 4x. ``flow_links`` is
    the number of link-only blocks in the flow.
    """
    flow_weights: Counter[int] = Counter()
    for block in blocks:
        flow_weights[block.flow] += (block.words - block.link_words) * (
            block.region != FURNITURE
        )
    for flow in {
        b.flow for b in blocks if b.tag == "h1" and flow_weights[b.flow] > b.words
    }:
        flow_weights[flow] *= 4
    flow_links = Counter(b.flow for b in blocks if b.link_words == b.words)
    max_weight = max([1, *flow_weights.values()])
    regions = {block.region for block in blocks}
    main_region = (
        ARTICLE if ARTICLE in regions else CONTENT if CONTENT in regions else None
    )
    stats = [(0, 0.0), *((b.words, b.link_words / b.words) for b in blocks), (0, 0.0)]
    return [
        (
            *block_stats,
            *prev_stats,
            *next_stats,
            block.tag in HEADING_TAGS,
            block.tag in PROSE_TAGS,
            block.region == FURNITURE,
            0 if main_region is None else 1 if block.region == main_region else -1,
            flow_weights[block.flow] / max_weight,
            flow_links[block.flow],
        )
        for block, prev_stats, block_stats, next_stats in zip(
            blocks, stats, stats[1:], stats[2:]
        )
    ]
