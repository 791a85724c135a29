"""Resolve a page's element nesting. This is the only page analysis step that needs a stack, so it runs in Python.

The parser matches browser behavior for well-nested markup with omitted tags. All queries on the resulting tree use
Spark expressions (``functions.dom``).
"""

import html
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass

from siteloom.functions.markup import (
    ATTRIBUTES,
    COMMENT_END,
    COMMENT_TEXT,
    FOREIGN_TAGS,
    NAME_END,
    RAW_TAG_NAME,
    TAG_NAME,
    TEXT_ONLY_TAGS,
    VERBATIM_TAGS,
    normalize_markup,
    simplify_markup,
)
from siteloom.functions.text import WHITE_SPACE

ELEMENT_FIELDS = "tag: string, index: int, parent: int, last: int, depth: int, sibling_no: int, text_from: int, text_to: int"

# Groups of element names from the HTML standard's parsing rules.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEAD_TAGS = frozenset(
    "base link meta noframes noscript script style template title".split()
)
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer
    form header hgroup hr li listing main menu nav ol p pre search section summary table ul xmp""".split()
)
_SCOPE_TAGS = frozenset(
    "applet body button caption html marquee object select table td th".split()
)
_TABLE_PARENTS = {
    **dict.fromkeys(["td", "th"], ("tr",)),
    "tr": ("tbody", "thead", "tfoot"),
    "col": ("colgroup",),
    **dict.fromkeys(["caption", "colgroup", "tbody", "tfoot", "thead"], ("table",)),
}
_ITEM_BOUNDARY_TAGS = (BLOCK_TAGS | _SCOPE_TAGS) - {"address", "div", "p"}
_INLINE_BOUNDARY_TAGS = (BLOCK_TAGS | _SCOPE_TAGS) - {"p"}
# Maps a start tag to the open elements it implicitly closes, unless one of _ITEM_BOUNDARY_TAGS lies between them.
_IMPLIED_END_TAGS = {
    **{tag: {tag} for tag in ("a", "button", "li", "option", "optgroup")},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["rp", "rt"], {"rp", "rt"}),
}

# Matches a text node and the markup after it: a tag, a raw text element, or markup to skip.
_TOKEN = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?])|</\Z)*+)
    (?: </({TAG_NAME}){ATTRIBUTES}>
      | <({RAW_TAG_NAME})({ATTRIBUTES})>((?:[^<]++|<(?!/\3{NAME_END}))*+)
      | <({TAG_NAME})({ATTRIBUTES})>
      | <!--{COMMENT_TEXT}{COMMENT_END} | </?[a-z].* | <[^>]*+>? | \Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


@dataclass(slots=True)
class _OpenElement:
    index: int | None
    sibling_no: int
    text_from: int
    attributes: str
    n_children: int = 0


class PageTree:
    """A parsed page: its text nodes (``texts``) and the ``elements`` matching ``included_tags`` (None for all).

    Each element is a tuple of the ``ELEMENT_FIELDS`` followed by the values returned by ``read_attributes``.
    Only text inside a ``text_within`` element is collected.
    """

    def __init__(
        self,
        content: str,
        included_tags: frozenset[str] | None,
        read_attributes: Callable[[str], tuple],
        text_within: str | None = "html",
    ):
        self.elements: list[tuple | None] = []
        self.texts: list[str] = []
        self._wanted = included_tags
        self._read_attributes = read_attributes
        self._text_within = text_within
        self._open_tags: list[str] = []
        self._open_elements = [_OpenElement(None, 0, 0, "")]
        self._frame = {"html": self._push("html"), "head": self._push("head")}
        self._read(
            simplify_markup(
                normalize_markup(content.removeprefix("\N{BYTE ORDER MARK}"))
            )
        )
        self._enter_body()
        self._pop_to(0)

    def _read(self, source: str) -> None:
        for (
            text,
            end_tag,
            raw_tag,
            raw_attributes,
            raw_text,
            tag,
            attributes,
        ) in _TOKEN.findall(source):
            if text:
                if "body" not in self._frame and text.strip(WHITE_SPACE):
                    self._enter_body()
                if self._text_within:
                    self._keep(text, html.unescape)
            if end_tag:
                self._end(end_tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag:
                self._start(raw_tag.lower(), raw_attributes)
                if raw_tag.lower() in TEXT_ONLY_TAGS:
                    self._keep(raw_text.removeprefix("\n"), html.unescape)
                elif raw_tag.lower() in VERBATIM_TAGS:
                    self._keep(raw_text, str)

    def _keep(self, raw_text: str, decode: Callable[[str], str]) -> None:
        if self._text_within in self._open_tags:
            self.texts.append(decode(raw_text))

    def _start(self, tag: str, attributes: str) -> None:
        if (
            "body" not in self._frame
            and tag not in _HEAD_TAGS
            and tag not in self._frame
        ):
            self._enter_body()
        if tag in self._frame:
            if self._frame[tag]:
                self._frame[tag].attributes += f" {attributes}"
            return
        if tag == "form" and "form" in self._open_tags:
            return
        if tag == "optgroup":
            self._close({"option"}, _ITEM_BOUNDARY_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(_IMPLIED_END_TAGS[tag], _ITEM_BOUNDARY_TAGS)
        if tag in BLOCK_TAGS:
            self._close(("p",), _INLINE_BOUNDARY_TAGS)
            if tag in HEADINGS and self._open_tags[-1] in HEADINGS:
                self._pop()
        elif tag in _TABLE_PARENTS and not self._reach_table_parent(tag):
            return
        self._push(tag, attributes)
        if tag in _VOID_TAGS or (
            attributes.endswith("/")
            and any(name in self._open_tags for name in FOREIGN_TAGS)
        ):
            self._pop()

    def _end(self, tag: str) -> None:
        if tag in self._frame:
            return
        if tag == self._open_tags[-1]:
            self._pop()
        elif tag in ("p", "br"):
            if "body" in self._frame and not self._close({tag}, _SCOPE_TAGS):
                self._push(tag)
                self._pop()
        elif tag == "table" or tag in _TABLE_PARENTS:
            self._close({tag}, {"table"})
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            self._close(
                HEADINGS if tag in HEADINGS else {tag},
                _SCOPE_TAGS | {"ol", "ul"} if tag == "li" else _SCOPE_TAGS,
            )
        else:
            self._close({tag}, _INLINE_BOUNDARY_TAGS)

    def _enter_body(self) -> None:
        if "body" not in self._frame:
            self._pop_to(1)
            self._frame["body"] = self._push("body")

    def _reach_table_parent(self, tag: str) -> bool:
        """Close or implicitly open elements until this table tag's parent is innermost. Return False outside tables."""
        parents = _TABLE_PARENTS[tag]
        level = self._find(parents, {"table"})
        if level is not None:
            self._pop_to(level + 1)
        elif "table" in self._open_tags:
            self._start(parents[0], "")
        return self._open_tags[-1] in parents

    def _find(
        self, tags: Collection[str], boundary_tags: Collection[str]
    ) -> int | None:
        """Return the stack level of the innermost open element in ``tags``, or None. Stop at any ``boundary_tags``."""
        level = len(self._open_tags) - 1
        while self._open_tags[level] not in tags:
            if not level or self._open_tags[level] in boundary_tags:
                return None
            level -= 1
        return level

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        level = self._find(tags, boundary_tags)
        if level is not None:
            self._pop_to(level)
        return level is not None

    def _push(self, tag: str, attributes: str = "") -> _OpenElement | None:
        self._open_tags.append(tag)
        if self._wanted is not None and tag not in self._wanted:
            return None
        parent = self._open_elements[-1]
        element = _OpenElement(
            len(self.elements), parent.n_children, len(self.texts), attributes
        )
        parent.n_children += 1
        self.elements.append(None)
        self._open_elements.append(element)
        return element

    def _pop(self) -> None:
        tag = self._open_tags.pop()
        if self._wanted is None or tag in self._wanted:
            element = self._open_elements.pop()
            parent = self._open_elements[-1].index
            depth = len(self._open_elements) - 1
            last = len(self.elements) - 1
            fields = (
                tag,
                element.index,
                parent,
                last,
                depth,
                element.sibling_no,
                element.text_from,
                len(self.texts),
            )
            self.elements[element.index] = fields + self._read_attributes(
                element.attributes
            )

    def _pop_to(self, level: int) -> None:
        while len(self._open_tags) > level:
            self._pop()
