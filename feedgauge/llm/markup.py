"""Parse possibly malformed HTML into a well-formed tree of block elements and text nodes."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

TEXT_NODE = "#text"
CONTAINER_TAGS = frozenset(
    "article center div form header main section table tbody td tr".split()
)

_MAX_DEPTH = 100
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog fieldset footer form header menu nav select".split()
)
_FLOW_TAGS = "address blockquote caption dd details dl dt figcaption figure li ol p pre summary tfoot th thead ul"
_BLOCK_TAGS = (
    CONTAINER_TAGS | _HEADING_TAGS | _BOILERPLATE_TAGS | frozenset(_FLOW_TAGS.split())
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
# Keywords in class, id and role attributes that indicate boilerplate around the main content.
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog disqus foot footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget
    """.split())

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe|svg|object|video|audio)
      (?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)
    | <[!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Matches auto-generated class names and layout modifiers such as "has-sidebar".
_IGNORED_NAME_PATTERN = re.compile(r"[0-9][a-z]|\b(?:has|with|without|no)[_-]")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """A text node or a block element containing text. ``label`` combines the tag name with its first class or id."""

    name: str
    label: str
    furniture: bool = False
    children: list[Element] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0

    def longest_text(self) -> str:
        """Return the longest text in this subtree, skipping boilerplate descendants."""
        return max(
            [
                self.text,
                *(
                    child.longest_text()
                    for child in self.children
                    if not child.furniture
                ),
            ],
            key=len,
        )


def parse_page(html: str) -> Element:
    """Parse HTML into a block tree, unwrapping inline markup and dropping scripts, styles, comments and empty elements.

    Character references are decoded and whitespace is collapsed. A line break tag ends the current text node.
    Elements beyond the maximum nesting depth are flattened into their ancestor, so no text is lost.
    """
    builder = _PageBuilder()
    leading_text, *tokens = _TOKEN.split(html)
    builder.add_text(leading_text)
    for closing_slash, name, attributes, text in zip(
        tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if closing_slash:
            builder.end_tag(name.lower())
        elif name:
            builder.start_tag(name.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _PageBuilder:
    def __init__(self):
        self._open = [Element("page", "page")]
        self._pieces, self._link_chars = [], 0
        self._in_link, self._muted_by = False, None

    def add_text(self, raw: str) -> None:
        if not self._muted_by:
            self._pieces.append(
                unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
            )
            self._link_chars += self._in_link * len(self._pieces[-1])

    def start_tag(self, name: str, attributes: str) -> None:
        if name in ("br", "hr"):
            self._end_text()
        elif name in _BLOCK_TAGS:
            self._end_text()
            while self._open[-1].name == "p" or self._open[
                -1
            ].name in _IMPLIED_END_TAGS.get(name, ()):
                self._close()
            if len(self._open) < _MAX_DEPTH:
                self._open.append(Element(name, *_parse_start_tag(name, attributes)))
        elif name == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            name in ("span", "small", "ins")
            and self._open[-1].name != "pre"
            and _parse_start_tag(name, attributes)[1]
        ):
            self._muted_by = self._muted_by or name

    def end_tag(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_text()
            self._in_link = False
            if self._open[-1].name == name or any(
                element.name == name for element in self._open
            ):
                while self._close().name != name:
                    pass
        elif name == "a":
            self._in_link = False
        elif name == self._muted_by:
            self._muted_by = None

    def finish(self) -> Element:
        self._end_text()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._open[-1].children.append(
                Element(
                    TEXT_NODE,
                    TEXT_NODE,
                    text=text,
                    link_chars=min(self._link_chars, len(text)),
                )
            )
        self._pieces, self._link_chars, self._muted_by = [], 0, None

    def _close(self) -> Element:
        element = self._open.pop()
        if element.children:
            self._open[-1].children.append(element)
        return element


@lru_cache(maxsize=1024)
def _parse_start_tag(name: str, attributes: str) -> tuple[str, bool]:
    """Return a start tag's label, with page-specific digits stripped, and whether the tag marks boilerplate."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = [
        *attrs.get("class", "").split(),
        *attrs.get("id", "").split(),
        *attrs.get("role", "").split(),
    ]
    words = {
        part.lower()
        for ident in identifiers
        for part in _NAME_PART.findall(ident)
        if not _IGNORED_NAME_PATTERN.search(ident)
    }
    is_hidden = "hidden" in attrs or re.search(
        r"display:\s*none|visibility:\s*hidden", attrs.get("style", "")
    )
    label = f"{name}.{re.sub('[0-9]{3,}', '', identifiers[0])}" if identifiers else name
    return label, bool(
        name in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS or is_hidden
    )
