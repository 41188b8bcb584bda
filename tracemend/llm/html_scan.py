"""Tokenize HTML into tags and runs of words in linear time, tolerating malformed markup."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Token kinds that are not tag names.
WORD, LINK_WORD, FURNITURE, OTHER_TAG = "#word", "#link-word", "#furniture", "#tag"
NO_LANDMARK, MAIN, ARTICLE = range(3)

# HTML elements grouped by how they affect text extraction.
_RAW_TEXT = set("script style title textarea noscript iframe noembed noframes".split())
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _HEADINGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_INLINE = set(
    "a abbr b cite code em font i mark q s small span strong sub sup time u".split()
)
_NAMED = _BLOCKS | _INLINE | _VOID | _RAW_TEXT
_ENDED_BY_SIBLING = set("li dd dt td th tr a".split())
_BOILERPLATE_TAGS = set(
    "nav aside footer form menu dialog button select label template svg canvas object audio "
    "video".split()
)
# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search menu menubar dialog alertdialog alert "
    "form".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination pager masthead topbar toolbar footer "
    "copyright sidebar widget related recommended share sharing social cookie cookies consent gdpr "
    "notice popup modal newsletter subscribe signup login comment comments replies".split()
)
# Class name prefixes that denote a state or topic, as in "has-sidebar" and "tag-social".
_QUALIFIERS = set("has with no is tag category".split())

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}\b[^>]*+>?", re.IGNORECASE) for name in _RAW_TEXT
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Token(NamedTuple):
    """A tag or a run of ``count`` words. ``block`` is the text block index, or -1 for a tag."""

    kind: str
    landmark: int
    count: int = 1
    block: int = -1


class _Element(NamedTuple):
    """An open element. ``muted`` marks boilerplate; in a ``byline``, only heading text is kept."""

    name: str = ""
    landmark: int = NO_LANDMARK
    muted: bool = False
    byline: bool = False
    linked: bool = False


class Page:
    """A parsed HTML page with its ``tokens`` and text ``blocks``.

    Boilerplate, such as a menu, ad or comment section, is reduced to a single token with no words.
    ``landmark`` is the most specific landmark type on the page that contains words.
    """

    def __init__(self, html: str):
        self.tokens: list[Token] = []
        self.blocks: list[str] = []
        self.landmark = NO_LANDMARK
        self._pending: list[str] = []
        self._stack = [_Element()]
        self._open: Counter[str] = Counter()
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            closing, name, attributes = markup.groups()
            if name is None:
                continue
            name = name.lower()
            if closing:
                self._close(name)
            elif name in _RAW_TEXT and not attributes.endswith("/"):
                end_tag = _RAW_TEXT_ENDS[name].search(html, position)
                position = end_tag.end() if end_tag else len(html)
            else:
                self._start(name, attributes)
        self._text(html[position:])
        self._end_block()

    def _text(self, raw_text: str) -> None:
        element = self._stack[-1]
        if element.muted or element.byline:
            return
        text = unescape(raw_text)
        self._pending.append(text)
        if num_words := len(text.split()):
            kind = LINK_WORD if element.linked else WORD
            self.tokens.append(
                Token(kind, element.landmark, num_words, len(self.blocks))
            )
            self.landmark = max(self.landmark, element.landmark)

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCKS and self._open["p"]:
            self._close("p")
        if name in _ENDED_BY_SIBLING and self._stack[-1].name == name:
            self._close(name)
        parent = self._stack[-1]
        element = _open_element(parent, name, attributes)
        if not (parent.muted and element.muted):
            self._tag(name, element)
        if (
            name not in _VOID
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._stack.append(element)
            self._open[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open ``name`` element, if any, and its unclosed descendants."""
        element = self._stack[-1]
        while self._open[name]:
            element = self._stack.pop()
            self._open[element.name] -= 1
            if element.name == name:
                break
        if not element.muted:
            self._tag(name, element)

    def _tag(self, name: str, element: _Element) -> None:
        if name in _BLOCKS:
            self._end_block()
        elif name == "br":
            self._pending.append(" ")
        kind = FURNITURE if element.muted else name if name in _NAMED else OTHER_TAG
        self.tokens.append(Token(kind, element.landmark))

    def _end_block(self) -> None:
        if self._pending:
            if words := "".join(self._pending).split():
                self.blocks.append(" ".join(words))
            self._pending.clear()


def _open_element(parent: _Element, name: str, attributes: str) -> _Element:
    role, keywords, is_hidden = _parse_attributes(attributes)
    if name == "main" or role == "main":
        # Some sites wrap the whole page in a form or in a layout container named after its sidebar.
        return _Element(name, max(parent.landmark, MAIN), is_hidden)
    if name in ("html", "body"):
        return parent._replace(name=name)
    is_header = name == "header" or "header" in keywords and name not in _HEADINGS
    is_boilerplate = (
        parent.muted
        or is_hidden
        or name in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not keywords.isdisjoint(_BOILERPLATE_WORDS)
        or (is_header and parent.landmark == NO_LANDMARK)
    )
    landmark = ARTICLE if "article" in (name, role) else parent.landmark
    is_byline = (parent.byline or is_header) and name not in _HEADINGS
    return _Element(
        name, landmark, is_boilerplate, is_byline, parent.linked or name == "a"
    )


@lru_cache(maxsize=256)
def _parse_attributes(source: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's role, its class and id keywords, and whether it is hidden."""
    attrs = {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }
    keywords = set()
    for identifier in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
        parts = [part.lower() for part in _NAME_PART.findall(identifier)]
        if parts and parts[0] not in _QUALIFIERS:
            keywords.update(parts)
    role = (
        "article"
        if attrs.get("itemprop") == "articleBody"
        else attrs.get("role", "").lower()
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE.search(attrs.get("style", "")) is not None
    )
    return role, frozenset(keywords), is_hidden
