"""Single-pass, linear-time HTML parser that extracts text blocks and tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
HIDDEN = "hidden"
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Elements whose content is neither parsed as markup nor included in the visible text.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = (
    {"a": ("a",), "li": ("li",), "tr": ("td", "th", "tr")}
    | dict.fromkeys(("dd", "dt"), ("dd", "dt"))
    | dict.fromkeys(("td", "th"), ("td", "th"))
)
_KIND_OF_TAG = (
    {"article": ARTICLE, "main": MAIN, "header": HEADER}
    | dict.fromkeys("aside dialog footer form menu nav".split(), FURNITURE)
    | dict.fromkeys(
        "audio button canvas object select svg template video".split(), HIDDEN
    )
)
_KIND_OF_ROLE = {"article": ARTICLE, "main": MAIN, "banner": HEADER} | dict.fromkeys(
    "alert alertdialog complementary contentinfo dialog form menu navigation search".split(),
    FURNITURE,
)
# Words in class names and ids that commonly indicate boilerplate around an article.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs byline comment commentlist comments consent cookie cookies copyright crumbs
    disclaimer discussion disqus feedback foot footer gdpr legal login menu modal nav navbar
    navigation newsletter notice overlay pager pagination paywall popup promo promoted recommended
    related replies reply respond responses share sharing side sidebar signup social sponsor
    sponsored subscribe tags toolbar topbar widget""".split()
)
_HEADER_WORDS = frozenset(("head", "header", "masthead"))
_ARTICLE_NAME = re.compile(r"(article|entry|post|story)[-_]*(body|content|text)?")
# Layout, topic, article header and state classes, which are excluded from keyword matching.
_NEUTRAL_NAME = re.compile(
    r"(has|no|with|tag|category)[-_]|(article|entry|post|story)[-_]*head|comments[-_](open|closed)"
)

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
        | !-- (?: -?> | .*? (?:--!?>|\Z) )
        | [!?/] [^>]*+ (?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{8})[0-9]++|&#0{8,}([0-9])")


@dataclass
class Block:
    """Text between two block boundaries.

    ``joint`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    tag: str
    link_share: float
    joint: int


@dataclass
class Region:
    """An element that contains multiple blocks, or whose markup identifies its ``kind``.

    ``own_blocks`` is the subset of ``blocks`` not contained in a nested region.
    """

    kind: str | None
    depth: int
    blocks: range
    own_blocks: list[int]


@dataclass
class Page:
    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    regions: list[Region] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Extract the page's visible text, decoding HTML entities and collapsing whitespace."""
    parser, position = _PageParser(), 0
    while match := _MARKUP.search(html, position):
        parser.text(html[position : match.start()])
        position = match.end()
        closing, name, attributes = match.groups()
        if not name or (tag := name.lower()) in _DOCUMENT_TAGS:
            continue
        if closing:
            parser.close(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                html, position
            )
            start = position
            position = end_tag.start() if end_tag else len(html)
            if tag == "title" and not parser.page.title:
                parser.page.title = " ".join(
                    _decode_entities(html[start:position]).split()
                )
        else:
            parser.open(tag, attributes)
    parser.text(html[position:])
    return parser.finish()


@dataclass
class _Element:
    tag: str
    kind: str | None
    is_block: bool
    first_block: int
    is_link: bool = False
    own_blocks: list[int] = field(default_factory=list)


class _PageParser:
    def __init__(self) -> None:
        self.page = Page()
        self.elements = [_Element("body", None, True, 0)]
        self.containers = self.elements.copy()
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.hiding = self.linking = self.link_length = self.joint = 0
        self.after_break = False

    def text(self, raw: str) -> None:
        if not raw or self.hiding:
            return
        text = _decode_entities(raw)
        self.pieces.append(text)
        self.after_break = self.after_break and text.isspace()
        if self.linking:
            self.link_length += len(" ".join(text.split()))

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            # A single <br> is whitespace; two in a row start a new paragraph.
            if self.after_break:
                self._end_block()
            self.pieces.append(" ")
            self.after_break = True
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.close("p")
        while self.elements and self.elements[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and raw_attrs.endswith("/")
        ):
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        kind = _classify_element(tag, attrs)
        is_link = not is_block and self._leads_away(tag, kind, attrs)
        element = _Element(tag, kind, is_block, len(self.page.blocks), is_link)
        self.elements.append(element)
        self._count(element, 1)
        if is_block:
            self.containers.append(element)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self.open_tags[tag] and self._pop() != tag:
            continue

    def finish(self) -> Page:
        self._end_block()
        while self.elements:
            self._pop()
        return self.page

    def _leads_away(self, tag: str, kind: str | None, attrs: dict[str, str]) -> bool:
        """Return whether an inline element's text counts as link text.

        Inline boilerplate counts too. Anchor targets, heading permalinks and code comments do not.
        """
        if tag != "a":
            return kind == FURNITURE and not (
                self.open_tags["pre"] or self.open_tags["code"]
            )
        if "href" not in attrs:
            return "name" not in attrs and "id" not in attrs
        return not (
            attrs["href"].startswith("#") and self.containers[-1].tag in HEADINGS
        )

    def _pop(self) -> str:
        element = self.elements.pop()
        self._count(element, -1)
        if element.is_block:
            self._end_block()
            self.containers.pop()
            depth = len(self.containers)
            blocks = range(element.first_block, len(self.page.blocks))
            if len(blocks) > 1 or (blocks and element.kind):
                self.page.regions.append(
                    Region(element.kind, depth, blocks, element.own_blocks)
                )
            elif depth:
                self.containers[-1].own_blocks += element.own_blocks
            self.joint = min(self.joint, depth)
        return element.tag

    def _count(self, element: _Element, delta: int) -> None:
        self.open_tags[element.tag] += delta
        if element.kind == HIDDEN:
            self.hiding += delta
        elif element.is_link:
            self.linking += delta

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            parent = self.containers[-1]
            link_density = self.link_length / len(text)
            parent.own_blocks.append(len(self.page.blocks))
            self.page.blocks.append(Block(text, parent.tag, link_density, self.joint))
            self.joint = len(self.containers)
        self.pieces, self.link_length, self.after_break = [], 0, False


def _decode_entities(raw: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1\2", raw)) if "&" in raw else raw


def _classify_element(tag: str, attrs: dict[str, str]) -> str | None:
    tag_kind = _KIND_OF_TAG.get(tag)
    if not attrs or tag_kind == HIDDEN:
        return tag_kind
    if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "").lower()):
        return HIDDEN
    declared_kind = _KIND_OF_ROLE.get(attrs.get("role", "").lower(), tag_kind)
    # Ignore heading ids: they are derived from the heading's text and do not indicate its role.
    name_attrs = (
        ("class", "itemprop") if tag in HEADINGS else ("class", "id", "itemprop")
    )
    names = [
        name for attribute in name_attrs for name in attrs.get(attribute, "").split()
    ]
    if not names or declared_kind not in (None, ARTICLE):
        return declared_kind

    relevant_names = " ".join(
        name for name in names if not _NEUTRAL_NAME.match(name.lower())
    )
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", relevant_names)}
    if words & _BOILERPLATE_WORDS:
        return FURNITURE
    if declared_kind or any(_ARTICLE_NAME.fullmatch(name.lower()) for name in names):
        return ARTICLE
    return HEADER if words & _HEADER_WORDS else None
