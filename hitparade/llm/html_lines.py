"""Streaming HTML parser that splits a page into lines: text blocks with their tag counts."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Block elements start a line, void elements have no content, and skipped elements yield no text.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form head header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# The open blocks that each start tag implicitly closes. Other block tags only close a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Tag names, ARIA roles and class or id tokens that identify boilerplate around an article.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer form gdpr masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_PROSE_WORDS = frozenset({"article", "entry", "post", "section", "story", *HEADINGS})
_STATE_CLASS = re.compile(r"\b(?:has|no|with)[-_]\S*")
_TOPIC_CLASS = re.compile(r"(?<=\s)(?:category|tag)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# Labels of comment, ad and related-link sections in English, German, French and Spanish.
_BOILERPLATE_LABEL = re.compile(
    r"""[\W\d]*+(?:
        (?:reader\ |user\ )?comments | (?<=\d\ )(?:comment|repl(?:y|ies)|responses?)
      | (?:leave|add|post)\ a\ (?:comment|reply) | advertisement | sponsored(?:\ content|\ links)?
      | related\ (?:articles|posts|stories) | you\ (?:may|might)\ also\ like | share\ this
      | (?:leser)?kommentare | anzeige | werbung | commentaires | publicité
      | comentarios | publicidad
    )[\W\d]*+""",
    re.IGNORECASE | re.VERBOSE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_OPEN_MARKUP = re.compile(r"<[A-Za-z/!?]")
_FEED_CHARS = 1 << 16


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning lines ``[first, stop)``. ``is_furniture`` flags boilerplate."""

    tag: str
    style_class: str
    parent: Element | None
    is_furniture: bool
    is_hidden: bool
    first: int
    stop: int = 0


@dataclass(slots=True)
class Line:
    """A block of text. ``is_label`` is true if its non-link text is just a boilerplate label."""

    text: str
    tags: int
    links: int
    link_chars: int
    is_label: bool
    element: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element], str]:
    """Return a page's lines, its block elements in document order (root first) and its ``<title>``.

    An unterminated tag or comment consumes the rest of the page, as it does in a browser.
    """
    parser = _LineParser()
    html = _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html)
    # The parser rescans unterminated markup on every feed(), and from every "<" in it on close().
    # To avoid quadratic time on such pages, grow the chunks with the buffer and skip close().
    start = 0
    while start < len(html):
        stop = start + max(_FEED_CHARS, len(parser.rawdata))
        parser.feed(html[start:stop])
        start = stop
    if not _OPEN_MARKUP.match(parser.rawdata):
        parser.close()
    while parser.open:
        parser.end_element()
    return parser.lines, parser.elements, _collapse_whitespace(parser.title)


def _collapse_whitespace(fragments: list[str]) -> str:
    return " ".join("".join(fragments).split())


def _extract_name_tokens(tag: str, attrs: dict[str, str]) -> set[str]:
    """Return an element's tag name and the lowercase tokens of its class, role and id.

    A heading's id is ignored because it only repeats the heading text. State and topic classes such
    as ``has-sidebar`` or ``tag-social`` are also ignored.
    """
    if not attrs:
        return {tag}
    attr_names = ("class", "role") if tag in HEADINGS else ("class", "role", "id")
    attr_text = " ".join(attrs.get(name, "") for name in attr_names)
    attr_text = _STATE_CLASS.sub("", _TOPIC_CLASS.sub("", attr_text))
    return {tag, *map(str.lower, _NAME_WORD.findall(attr_text))}


class _LineParser(HTMLParser):
    """A lenient parser that, like a browser, ignores unmatched end tags and infers missing ones."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("", "", None, False, False, 0)
        self.lines = []
        self.elements = [root]
        self.open = [root]
        self._blocks = [root]
        self.title, self._depth_of = [], Counter()
        self._pieces, self._unlinked = [], []
        self._tags = self._links = self._link_chars = self._breaks = 0

    def handle_starttag(self, tag, attrs):
        # Treat a custom element as a block unless it is inside a paragraph or heading.
        is_block = (
            tag in _BLOCK_TAGS
            or "-" in tag
            and self._blocks[-1].tag not in ("p", *HEADINGS)
        )
        while is_block and self._blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self.handle_endtag(self._blocks[-1].tag)
        if tag == self.open[-1].tag == "a":
            self.handle_endtag(tag)
        self._breaks += tag == "br"
        if is_block or self._breaks > 1:
            self._end_line()
        self._pieces += [" "] * (tag == "br")
        self._tags, self._links = self._tags + 1, self._links + (tag == "a")
        if tag not in _VOID_TAGS:
            self._begin_element(
                tag, {name: value or "" for name, value in attrs}, is_block
            )

    def handle_endtag(self, tag):
        if depth := self._depth_of[tag]:
            self._tags += 1
            while self._depth_of[tag] == depth:
                self.end_element()

    def handle_data(self, data):
        if self.open[-1].tag == "title" and not self._depth_of["svg"]:
            self.title.append(data)
        if self.open[-1].is_hidden:
            return
        self._pieces.append(data)
        self._breaks *= data.isspace()
        if self._depth_of["a"]:
            self._link_chars += len(data.strip())
        else:
            self._unlinked.append(data)

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_element(self):
        element = self.open.pop()
        self._depth_of[element.tag] -= 1
        if element is self._blocks[-1]:
            self._end_line()
            self._blocks.pop().stop = len(self.lines)

    def _begin_element(self, tag: str, attrs: dict[str, str], is_block: bool):
        is_boilerplate = self._is_furniture(tag, attrs)
        is_hidden = (
            self.open[-1].is_hidden
            or tag in _SKIPPED_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
            or (is_boilerplate and not is_block)
        )
        style_class = attrs.get("class", "")
        parent = self._blocks[-1]
        element = Element(
            tag, style_class, parent, is_boilerplate, is_hidden, len(self.lines)
        )
        self.open.append(element)
        self._depth_of[tag] += 1
        if is_block:
            self._blocks.append(element)
            self.elements.append(element)

    def _is_furniture(self, tag: str, attrs: dict[str, str]) -> bool:
        """Return whether an element is boilerplate.

        A nested article is treated as a comment or teaser. Name tokens are ignored inside code.
        """
        if tag == "article" and self._depth_of["article"]:
            return True
        tokens = _extract_name_tokens(tag, attrs)
        in_article = (
            self._depth_of["article"] or self._depth_of["main"] or tokens & _PROSE_WORDS
        )
        has_boilerplate_name = tokens & _BOILERPLATE_WORDS or (
            "header" in tokens and not in_article
        )
        return bool(has_boilerplate_name) and not (
            self._depth_of["pre"] or self._depth_of["code"]
        )

    def _end_line(self):
        """Flush buffered text as a line. If there is none, its tags count towards the next line."""
        if text := _collapse_whitespace(self._pieces):
            is_label = bool(_BOILERPLATE_LABEL.fullmatch("".join(self._unlinked)))
            counts = self._tags, self._links, self._link_chars
            self.lines.append(Line(text, *counts, is_label, self._blocks[-1]))
            self._tags = 0
        self._pieces, self._unlinked = [], []
        self._links = self._link_chars = self._breaks = 0
