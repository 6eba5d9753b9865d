"""Extract text blocks from HTML, filtering out boilerplate based on tags and attributes."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements, and elements that a sibling's start tag closes implicitly.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": BLOCK_TAGS - {"br"},
}
CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags that never contain prose, followed by the tags, ARIA roles and class/id keywords that indicate boilerplate.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class names such as "has-sidebar" or "tag-cookies" describe an article; they do not indicate boilerplate.
DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)\S*\b(?:category|has|no|tag|with|without)[-_]\S+"
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# An element with none of these tags or attributes inherits its parent's classification.
SIGNIFICANT_TAGS = IGNORED_TAGS | BOILERPLATE_TAGS | HEADINGS | {"article", "main"}
SIGNIFICANT_ATTRIBUTES = frozenset(
    "aria-hidden class hidden id itemprop role style".split()
)

# Fast path: text followed by a well-formed tag, comment or doctype, which needs no error recovery.
ATTRIBUTE = re.compile(
    r"""[ \t\n\r\f]++([-\w:.@]++)(?:="([^"]*+)"|='([^']*+)'|=([^\s"'=>][^\s>]*+))?"""
)
WELL_FORMED = re.compile(
    r"(?P<text>[^<]*+)<(?:/(?P<end>[a-zA-Z][-a-zA-Z0-9:]*+)>"
    rf"|(?P<start>[a-zA-Z][-a-zA-Z0-9:]*+)(?P<attributes>(?>(?:{ATTRIBUTE.pattern})*))[ \t\n\r\f]*+(?P<empty>/?)>"
    r"|!--(?!-?>)[^-]*+(?:-[^-]++)*+-->|!(?ai:doctype)[^>]*+>)"
)
RAW_TEXT_ENDS = {
    tag: re.compile(rf"</\s*(?ai:{tag})\s*>") for tag in ("script", "style")
}


class ElementContext(NamedTuple):
    """Parser state for an open element, derived from the element and its ancestors.

    If the element itself looks like boilerplate, `opened` holds the element, character and h1 counts at its start.
    """

    tag: str = ""
    block_depth: int = 0
    unread: bool = False
    furniture: bool = False
    in_main: bool = False
    in_article: bool = False
    in_byline: bool = False
    in_link: bool = False
    opened: tuple[int, int, int] | None = None


class Block(NamedTuple):
    text: str
    in_article: bool
    in_main: bool


def extract_candidate_blocks(html: str) -> list[Block]:
    """Return candidate main-text blocks in document order, with entities decoded and whitespace collapsed.

    If the page marks up its main content or articles, only those blocks are returned. If every h1 appears to be
    in boilerplate, an element containing an h1 and most of the page's text is treated as a content wrapper,
    regardless of its class, id or role. Unclosed and unmatched tags are tolerated.
    """
    parser = _BlockParser(html)
    if parser.wrappers and not parser.kept_title:
        parser = _BlockParser(html, parser.wrappers)
    return [block for block in parser.blocks if block.in_main] or parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self, html: str, wrappers: Iterable[int] = ()):
        super().__init__()
        self.blocks: list[Block] = []
        self.wrappers = set(wrappers)
        self.kept_title = False
        self._open = [ElementContext()]
        self._open_tags = defaultdict(int)
        self._pieces = []
        self._linked_chars = 0
        self._block_place = ElementContext()
        self._elements = self._chars = self._titles = 0
        self._titled: dict[int, int] = {}
        # Unlike browsers, HTMLParser fails on unknown marked sections and overlong numeric character references.
        html = OVERLONG_CHAR_REFERENCE.sub("&#xFFFD;", html.replace("<![", "<!_["))
        self.feed(html[self._read_well_formed(html) :])
        self.close()
        self.end_block()
        self._close_down_to(1)
        self.wrappers |= {
            element
            for element, chars in self._titled.items()
            if 2 * chars > self._chars
        }

    def _read_well_formed(self, html: str) -> int:
        """Parse with one regex match per tag and return the offset where the slower, lenient parser must resume."""
        pos = 0
        while match := WELL_FORMED.match(html, pos):
            text, end, start, attributes, self_closing = match.group(
                "text", "end", "start", "attributes", "empty"
            )
            pos = match.end()
            if text:
                self.handle_data(unescape(text))
            if end:
                self.handle_endtag(end.lower())
            elif start:
                tag, attr_matches = start.lower(), (
                    ATTRIBUTE.findall(attributes) if attributes else ()
                )
                self._start(
                    tag,
                    {
                        name.lower(): unescape("".join(values))
                        for name, *values in attr_matches
                    },
                )
                if self_closing:
                    self.handle_endtag(tag)
                elif tag in RAW_TEXT_ENDS:
                    pos = (
                        end_match.start()
                        if (end_match := RAW_TEXT_ENDS[tag].search(html, pos))
                        else len(html)
                    )
        return pos

    def handle_starttag(self, tag, attrs):
        self._start(tag, {name: value or "" for name, value in attrs})

    def _start(self, tag: str, attributes: dict[str, str]):
        if tag in BLOCK_TAGS:
            self.end_block()
            while tag in CLOSED_BY.get(
                self._open[depth := self._open[-1].block_depth].tag, ()
            ):
                self._close_down_to(depth)
        if tag not in VOID_TAGS:
            self._open.append(self._place_of(tag, attributes))
            self._open_tags[tag] += 1
            self._elements += 1
        if tag == "h1":
            self._titles += 1
            self.kept_title |= not self._open[-1].furniture

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data):
        context = self._open[-1]
        self._chars += 0 if context.unread or context.in_link else len(data.strip())
        if not (context.unread or context.furniture or context.in_byline):
            self._pieces.append(data)
            self._block_place = context
            self._linked_chars += len(data.strip()) if context.in_link else 0

    def end_block(self):
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        context = self._block_place
        if text and (context.in_article or 2 * self._linked_chars <= len(text)):
            self.blocks.append(Block(text, context.in_article, context.in_main))
        self._pieces, self._linked_chars = [], 0

    def _close_down_to(self, depth: int):
        while len(self._open) > depth:
            self._close_innermost()

    def _close_innermost(self) -> str:
        closed = self._open.pop()
        self._open_tags[closed.tag] -= 1
        if closed.opened and self._titles > closed.opened[2]:
            self._titled[closed.opened[0]] = self._chars - closed.opened[1]
        return closed.tag

    def _place_of(self, tag: str, attributes: dict[str, str]) -> ElementContext:
        outer = self._open[-1]
        depth = len(self._open) if tag in BLOCK_TAGS else outer.block_depth
        in_link = outer.in_link or (tag == "a" and "href" in attributes)
        if tag not in SIGNIFICANT_TAGS and SIGNIFICANT_ATTRIBUTES.isdisjoint(
            attributes
        ):
            return ElementContext(
                tag,
                depth,
                outer.unread,
                outer.furniture,
                outer.in_main,
                outer.in_article,
                outer.in_byline,
                in_link,
            )
        role = attributes.get("role")
        markers = BOILERPLATE_TAGS & {tag}
        if (
            attributes
            and tag not in ("html", "body")
            and tag not in HEADINGS
            and not self._open_tags["pre"]
        ):
            names = DESCRIPTIVE_NAME.sub(
                "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
            markers |= BOILERPLATE_KEYWORDS & set(
                map(str.lower, NAME_WORD.findall(names))
            ) | BOILERPLATE_ROLES & {role}
        if self._elements in self.wrappers:
            markers = frozenset()
        hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        is_main = "main" in (tag, role)
        is_article = (
            "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
        )
        # Keep only the headings from an article's header. Keep main content even inside a form or a wrapper.
        is_content_header = outer.in_main and markers == {"header"}
        return ElementContext(
            tag,
            depth,
            outer.unread
            or tag in IGNORED_TAGS
            or hidden
            or bool(HIDDEN_STYLE.search(attributes.get("style", ""))),
            not is_main
            and (outer.furniture or (bool(markers) and not is_content_header)),
            outer.in_main or is_main or is_article,
            outer.in_article or is_article,
            (outer.in_byline or is_content_header) and tag not in HEADINGS,
            in_link,
            (
                (self._elements, self._chars, self._titles)
                if markers and tag not in BOILERPLATE_TAGS - {"form"}
                else None
            ),
        )
