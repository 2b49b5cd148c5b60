"""Split an HTML page into text blocks annotated with markup metadata. Tolerates malformed HTML."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# HTML tags, grouped by how text extraction handles them.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in "iframe noframes noscript script style textarea title".split()
}
_IMPLIED_END_TAGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}}
_IMPLIED_END_TAGS |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "p": _BLOCK_TAGS,
}

# Keywords in a class, id or role attribute that identify boilerplate, headers and main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_HEADER_WORDS = frozenset({"head", "header"})
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:\b|_)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{64,};?")

PLAIN, CONTENT, HEADER, FURNITURE, UNREAD = range(5)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's blocks from index ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    role: int
    parent: "Element | None"
    first: int
    end: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, with its innermost block-level element."""

    text: str
    link_density: float
    element: Element


def parse_page(page: str) -> tuple[list[Block], list[Element]]:
    """Return a page's non-empty blocks and block-level elements in document order. The first element is the root."""
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(page, pos):
        if markup.start() > pos:
            parser.add_text(page[pos : markup.start()])
        pos = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            if not attributes.endswith("/"):
                end_tag = _RAW_TEXT_END_PATTERNS[tag].search(page, pos)
                pos = end_tag.end() if end_tag else len(page)
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(page[pos:])
    return parser.finish()


def _classify_element(tag: str, attribute_text: str) -> int:
    if tag in ("html", "body"):
        return PLAIN
    words = set()
    if attribute_text:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if is_hidden or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
            return UNREAD
        # Ignore a heading's id, which usually just repeats the heading text.
        keys = (
            ("class", "role")
            if tag in HEADING_TAGS
            else ("class", "id", "role", "itemprop")
        )
        names = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(attributes.get(key, "") for key in keys)
        )
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
    if tag in _SKIPPED_TAGS:
        return UNREAD
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return FURNITURE
    if tag == "header" or words & _HEADER_WORDS:
        return HEADER
    return CONTENT if tag in ("article", "main") or words & _CONTENT_WORDS else PLAIN


class _BlockParser:
    """Builds text blocks from a stream of tags and text, tracking the stack of open elements."""

    def __init__(self):
        self._blocks: list[Block] = []
        self._box = Element("html", PLAIN, None, 0)
        self._elements = [self._box]
        self._open: list[tuple[str, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._muted = 0
        self._parts: list[str] = []
        self._linked = 0
        self._after_break = False

    def add_text(self, raw: str) -> None:
        if self._muted:
            return
        text = (
            html.unescape(
                _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw)
            )
            if "&" in raw
            else raw
        )
        self._parts.append(text)
        self._after_break &= text.isspace()
        if self._open_counts["a"]:
            self._linked += sum(map(len, text.split()))

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or (tag == "br" and self._after_break):
            self._end_block()
            while tag in _IMPLIED_END_TAGS.get(self._box.tag, ()):
                self._pop()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self.close("a")
        is_anchor = tag == "a" and "href" not in attributes.lower()
        if tag in _VOID_TAGS or is_anchor or (tag != "a" and attributes.endswith("/")):
            return

        role = _classify_element(tag, attributes)
        in_code = self._open_counts["pre"] or self._open_counts["code"]
        skip_text = role == UNREAD or (
            role == FURNITURE and not is_block and not in_code
        )
        self._open.append((tag, skip_text))
        self._open_counts[tag] += 1
        self._muted += skip_text
        if is_block:
            self._box = Element(tag, role, self._box, len(self._blocks))
            self._elements.append(self._box)

    def close(self, tag: str) -> None:
        if self._open_counts[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def finish(self) -> tuple[list[Block], list[Element]]:
        while self._open:
            self._pop()
        self._end_block()
        self._box.end = len(self._blocks)
        return self._blocks, self._elements

    def _pop(self) -> str:
        tag, skip_text = self._open.pop()
        self._open_counts[tag] -= 1
        self._muted -= skip_text
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._box.end = len(self._blocks)
            self._box = self._box.parent
        return tag

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            self._blocks.append(
                Block(text, self._linked / (len(text) - len(words) + 1), self._box)
            )
        self._parts, self._linked, self._after_break = [], 0, False
