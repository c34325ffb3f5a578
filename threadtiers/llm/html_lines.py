"""Parse HTML into text lines with tag counts, using the standard library's streaming parser."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

from threadtiers.llm.html_marks import (
    CLOSING_HEADING,
    COMMENT_WORDS,
    BOILERPLATE_TAGS,
    Mark,
    find_boilerplate_markers,
    extract_attribute_words,
    has_article_word,
)

# Tag names grouped by layout role, based on the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | frozenset(
        """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure
    footer form header hr html legend li menu nav ol p pre summary table th tr ul""".split()
    )
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps each element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_LANDMARK_TAGS = frozenset({"article", "main"})
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile(r"<[a-zA-Z/!?]")
# The parser raises on a numeric character reference with too many digits to convert.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")

_FEED_CHARS = 1 << 16


@dataclass(slots=True, eq=False)
class Region:
    """The line range of a container element. A ``landmark`` is an ``<article>`` or ``<main>``."""

    parent: "Region | None"
    first: int
    is_article: bool = False
    landmark: "Region | None" = None
    end: int | None = None

    @property
    def lines(self) -> slice:
        return slice(self.first, self.end)

    def outward(self) -> Iterator["Region"]:
        """Yield this region and then its ancestors, innermost first."""
        region = self
        while region:
            yield region
            region = region.parent


@dataclass(slots=True)
class Line:
    """A ``block`` of visible text, with the number of tags since the previous block.

    ``mark`` is the innermost enclosing element flagged as likely boilerplate.
    """

    text: str
    tags: int
    link_chars: int
    block: str
    mark: Mark | None
    region: Region

    @property
    def unlinked_chars(self) -> int:
        return max(len(self.text) - self.link_chars, 0)

    @property
    def is_heading(self) -> bool:
        return self.block in _HEADING_TAGS

    @property
    def is_headline(self) -> bool:
        return self.block == "h1"

    @property
    def in_article(self) -> bool:
        return bool(self.region.landmark and self.region.landmark.is_article)


@dataclass(slots=True)
class _Element:
    tag: str
    block: str
    region: Region
    unseen: bool = False
    in_link: bool = False
    in_story: bool = False
    mark: Mark | None = None
    own_mark: Mark | None = None


def parse_lines(html: str) -> list[Line]:
    """Return a page's visible text blocks in order, tolerating unclosed and unmatched tags."""
    parser = _LineParser()
    html = _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html)
    for start in range(0, len(html), _FEED_CHARS):
        parser.feed(html[start : start + _FEED_CHARS])
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    """Tracks the stack of open elements and the parsed lines without building a DOM tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [_Element("", "", Region(None, 0))]
        self._open_tags = Counter()
        self._marks: list[Mark] = []
        self._last_prose = -1
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
                self._close(self._open[-1].block)
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1
        self._tags += not self._open[-1].unseen

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do; the base class raises on malformed ones."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, dropping any unterminated tag as browsers do.

        The base class takes quadratic time on such input.
        """
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._end_line()
        for mark in self._marks:
            mark.is_firm |= bool(mark.parent and mark.parent.is_firm)

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        # Class names in code are only syntax highlighting, and a heading's id repeats its text.
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        words = (
            set()
            if in_code
            else extract_attribute_words(
                tag, attributes, with_id=tag not in _HEADING_TAGS
            )
        )
        landmark_types = {tag, attributes.get("role")} & _LANDMARK_TAGS
        in_content = parent.in_story or bool(landmark_types) or has_article_word(words)
        markers = find_boilerplate_markers(tag, words, in_content)
        if attributes.get("aria-hidden") == "true":
            markers.add("aria-hidden")
        if "article" in landmark_types and self._follows_prose_of(
            parent.region.landmark
        ):
            markers.add("comment")
        own_mark = (
            self._mark(parent.mark, markers) if markers and tag in _BLOCK_TAGS else None
        )
        mark = own_mark or (None if tag == "main" else parent.mark)
        if mark and (landmark_types or tag == "h1"):
            mark.add_sign("landmark" if landmark_types else "headline")

        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        region = parent.region
        if tag in _CONTAINER_TAGS:
            region = Region(parent.region, len(self.lines), "article" in landmark_types)
            region.landmark = region if landmark_types else parent.region.landmark
        return _Element(
            tag,
            block=tag if tag in _BLOCK_TAGS else parent.block,
            region=region,
            unseen=bool(
                parent.unseen
                or tag in _INVISIBLE_TAGS
                or hidden
                or (markers and not own_mark)
            ),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_story=in_content,
            mark=mark,
            own_mark=own_mark,
        )

    def _follows_prose_of(self, landmark: Region | None) -> bool:
        """Check whether an article already has a paragraph; if so, nested articles are comments."""
        return bool(
            landmark and landmark.is_article and landmark.first <= self._last_prose
        )

    def _mark(self, parent: Mark | None, markers: set[str]) -> Mark:
        if parent and parent.is_form:
            parent.signs.add("furniture")
        self._marks.append(
            Mark(parent, bool(markers & COMMENT_WORDS), "form" in markers)
        )
        return self._marks[-1]

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        while True:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS:
                self._end_line()
            if element.tag in _CONTAINER_TAGS:
                element.region.end = len(self.lines)
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                break
        if element.own_mark and tag in BOILERPLATE_TAGS:
            element.own_mark.is_firm = True

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._open[-1]
            if element.block in _HEADING_TAGS - {"h1"} and CLOSING_HEADING.fullmatch(
                text
            ):
                self._mark_rest_of_container()
            if element.block == "p" and not element.mark:
                self._last_prose = len(self.lines)
            line = Line(
                text,
                self._tags,
                self._link_chars,
                element.block,
                element.mark,
                element.region,
            )
            self.lines.append(line)
            self._tags = 0
        self._pieces, self._link_chars = [], 0

    def _mark_rest_of_container(self) -> None:
        """Mark the rest of the container as comments, unless no paragraph has been seen yet."""
        if self._last_prose < 0:
            return
        mark = self._mark(None, {"comments"})
        for element in reversed(self._open):
            element.mark = mark
            if element.tag in _CONTAINER_TAGS or element.own_mark:
                return
