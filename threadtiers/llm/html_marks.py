"""Detect boilerplate around an article from HTML tag names and attributes."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

# Tags, and words in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright crumbs dialog
    foot footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice
    overlay pager pagination popup promo recommended related share sharing side sidebar sidenav
    signup social sponsor sponsored subnav subscribe toolbar topbar topnav trending
    widget""".split()
)
# Words that identify a class name as a layout modifier, such as "has-sidebar".
_LAYOUT_WORDS = frozenset(
    "category closed disabled enabled free has layout no open tag with without".split()
)
# Words that identify the article itself, whose header counts as content.
_ARTICLE_WORDS = frozenset("article entry hentry post story".split())
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Headings that end an article. A bare "Comments" is excluded because it may be a section title.
CLOSING_HEADING = re.compile(
    r"(?:\d+|no|one|readers?'?) (?:comments?|reply|replies|responses?)"
    r"|(?:comments|replies|responses) \(\d+\)"
    r"|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)",
    re.IGNORECASE,
)


@dataclass(slots=True, eq=False)
class Mark:
    """An element flagged as likely boilerplate.

    False positives are possible: a "content-sidebar-wrap", a page-wide form or an unclosed menu
    can contain the article. ``signs`` holds evidence of this, which ``is_firm`` overrides.
    """

    parent: "Mark | None"
    is_firm: bool = False
    is_form: bool = False
    signs: set[str] = field(default_factory=set)

    def outward(self) -> Iterator["Mark"]:
        """Yield this mark and its ancestors, innermost first."""
        mark = self
        while mark:
            yield mark
            mark = mark.parent

    def add_sign(self, signal: str) -> None:
        for mark in self.outward():
            if signal in mark.signs:
                return
            mark.signs.add(signal)


def extract_attribute_words(
    tag: str, attributes: Mapping[str, str | None], with_id: bool = True
) -> set[str]:
    """Return the lower-case words in an element's class, role and, optionally, id attributes."""
    attribute_words = set()
    if attributes and tag not in ("html", "body", "main"):
        for key in ("class", "role", "id") if with_id else ("class", "role"):
            for name in (attributes.get(key) or "").split():
                words = {word.lower() for word in _ATTRIBUTE_WORD.findall(name)}
                if not words & _LAYOUT_WORDS:
                    attribute_words |= words
    return attribute_words


def has_article_word(words: set[str]) -> bool:
    return not _ARTICLE_WORDS.isdisjoint(words)


def find_boilerplate_markers(tag: str, words: set[str], in_article: bool) -> set[str]:
    """Return the boilerplate markers in an element's tag and :func:`extract_attribute_words`."""
    markers = words & _BOILERPLATE_WORDS
    if tag in BOILERPLATE_TAGS or tag == "form":
        markers.add(tag)
    return markers - {"header"} if in_article else markers
