"""Split a page into one line of text per block, dropping the parts that its markup identifies as boilerplate."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, namedtuple
from itertools import accumulate, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from siteloom.operators.nesting import BLOCK_TAGS, HEADINGS, PageTree

# A line's region: UNMARKED if the page does not mark up its article, otherwise INSIDE or OUTSIDE the article.
UNMARKED, INSIDE, OUTSIDE = range(3)
ATTRIBUTES = ("class", "id", "role", "itemprop", "hidden", "style")

# Tags, ARIA roles and class or id keywords that indicate non-article content.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form head iframe menu nav noembed noframes noscript object select svg
    textarea title video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar topbar""".split()
)
_LINE_TAGS = BLOCK_TAGS | {"body", "caption", "legend", "td", "th", "tr"}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Generated names such as 'css-3ad7f' can contain keywords by accident.
_GENERATED_NAME = re.compile(
    r"(?<![a-z0-9])[a-z]*+[0-9]++[a-z][a-z0-9]*", re.IGNORECASE
)
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_MENU_LINK_DENSITY = 0.7
_SIBLING_GROUP_KEY = attrgetter("parent", "tag", "classes", "id")

_Element = namedtuple(
    "_Element",
    "tag index parent last depth sibling_no start end classes id role itemprop hidden style",
)


class _ElementContext(NamedTuple):
    """Text context from an element and its ancestors. ``mark`` is 2 inside an article and 1 inside main content."""

    is_furniture: bool = False
    mark: int = 0
    in_header: bool = False
    heading: str | None = None
    in_link: bool = False
    in_code: bool = False

    @property
    def is_shown(self) -> bool:
        """Whether the text is kept. Within a header, only article or main content headings are kept."""
        return not self.is_furniture and (
            not self.in_header or bool(self.mark and self.heading)
        )


def extract_page_lines(tree: PageTree) -> tuple[list[str], list[int]]:
    """Return the text lines and their regions for a page parsed with ``ATTRIBUTES``.

    Whitespace and single ``<br>`` tags collapse to one space; two consecutive ``<br>`` tags end the line. Outside a
    marked-up article, lines with high link density are dropped as menus. If no content is marked up but one container
    holds the headline and most of the text, lines outside it and its matching siblings are classified as ``OUTSIDE``.
    """
    elements = [_Element(*element) for element in tree.elements]
    contexts = _build_contexts(elements, tree.texts)
    innermost = np.zeros(len(tree.texts), np.int32)
    for element in elements:
        innermost[element.start : element.end] = element.index
    run_contexts = [contexts[index] for index in innermost.tolist()]
    breaks = Counter(element.start for element in elements if element.tag == "br")
    lines, line_contexts, starts = [], [], []
    for start, end in pairwise(_line_bounds(elements, tree.texts, breaks)):
        runs = [run for run in range(start, end) if run_contexts[run].is_shown]
        if line := " ".join(
            "".join(" " * breaks[run] + tree.texts[run] for run in runs).split()
        ):
            context = next(run_contexts[run] for run in runs if tree.texts[run].strip())
            link_text = "".join(
                tree.texts[run] for run in runs if run_contexts[run].in_link
            )
            if (
                context.mark == 2
                or context.heading == "h1"
                or not (link_text and _is_menu(line, link_text))
            ):
                lines.append(line)
                line_contexts.append(context)
                starts.append(start)
    max_mark = max((context.mark for context in line_contexts), default=0)
    if not max_mark:
        return lines, _classify_regions_by_headline(elements, lines, starts)
    has_headline = any(
        context.mark == max_mark and context.heading == "h1"
        for context in line_contexts
    )
    return lines, [
        _classify_region(context, max_mark, has_headline) for context in line_contexts
    ]


def _is_menu(line: str, link_text: str) -> bool:
    return sum(map(str.isalnum, link_text)) >= _MENU_LINK_DENSITY * sum(
        map(str.isalnum, line)
    )


def _classify_region(
    context: _ElementContext, max_mark: int, has_headline: bool
) -> int:
    if context.mark == max_mark:
        return INSIDE
    return UNMARKED if context.heading == "h1" and not has_headline else OUTSIDE


def _classify_regions_by_headline(
    elements: list[_Element], lines: list[str], starts: list[int]
) -> list[int]:
    offsets = [0, *accumulate(map(len, lines))]
    for parent in (
        elements[element.parent] for element in elements if element.tag == "h1"
    ):
        first = bisect_left(starts, parent.start)
        end = bisect_left(starts, parent.end)
        if end - first > 1 and 2 * (offsets[end] - offsets[first]) > offsets[-1]:
            regions = np.full(len(lines), OUTSIDE)
            for sibling in (
                elem
                for elem in elements
                if _SIBLING_GROUP_KEY(elem) == _SIBLING_GROUP_KEY(parent)
            ):
                regions[
                    bisect_left(starts, sibling.start) : bisect_left(
                        starts, sibling.end
                    )
                ] = UNMARKED
            return regions.tolist()
    return [UNMARKED] * len(lines)


def _line_bounds(
    elements: list[_Element], texts: list[str], breaks: Counter
) -> list[int]:
    bounds = {
        bound
        for element in elements
        if element.tag in _LINE_TAGS
        for bound in (element.start, element.end)
    }
    double_breaks = (
        run
        for run, n in breaks.items()
        if n > 1 or (run + 1 in breaks and texts[run].isspace())
    )
    return sorted({0, len(texts), *bounds, *double_breaks})


def _build_contexts(
    elements: list[_Element], texts: list[str]
) -> list[_ElementContext]:
    offsets = [0, *accumulate(map(len, texts))]
    landmarks = {
        tag: [elem.index for elem in elements if elem.tag == tag]
        for tag in ("article", "h1", "main")
    }

    def wraps_page(element: _Element) -> bool:
        """Check for a page wrapper, which is not boilerplate even if it is a form or has class 'with-sidebar'."""
        tags = {
            tag
            for tag, ix in landmarks.items()
            if bisect_left(ix, element.index) < bisect_right(ix, element.last)
        }
        has_most_text = (
            2 * (offsets[element.end] - offsets[element.start]) > offsets[-1]
        )
        has_article = "main" in tags or (
            "h1" in tags and (has_most_text or "article" in tags)
        )
        return has_article or element.tag in ("html", "body")

    contexts = []
    for element in elements:
        parent = (
            _ElementContext() if element.parent is None else contexts[element.parent]
        )
        context = (
            parent
            if parent.is_furniture
            else _derive_context(element, parent, wraps_page=False)
        )
        is_exempt = parent.is_shown and not context.is_shown and wraps_page(element)
        contexts.append(
            _derive_context(element, parent, wraps_page=True) if is_exempt else context
        )
    return contexts


def _derive_context(
    element: _Element, parent: _ElementContext, wraps_page: bool
) -> _ElementContext:
    tag = element.tag
    role = (element.role or "").lower()
    words = (
        set()
        if wraps_page or parent.in_code or tag in HEADINGS
        else _name_words(element)
    )
    is_hidden = element.hidden is not None or bool(
        element.style and _NOT_DISPLAYED.search(element.style)
    )
    skip_tag = tag in _BOILERPLATE_TAGS and not (tag == "form" and wraps_page)
    is_article = "article" in (tag, role) or element.itemprop == "articleBody"
    return _ElementContext(
        is_furniture=is_hidden
        or skip_tag
        or role in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS),
        mark=max(parent.mark, 2 if is_article else int("main" in (tag, role))),
        in_header=parent.in_header
        or tag == "header"
        or ("header" in words and tag not in ("th", "thead", "tr")),
        heading=tag if tag in HEADINGS else parent.heading,
        in_link=parent.in_link or tag == "a",
        in_code=parent.in_code or tag in ("code", "pre"),
    )


def _name_words(element: _Element) -> set[str]:
    if not element.classes and not element.id:
        return set()
    names = _GENERATED_NAME.sub("", f"{element.classes or ''} {element.id or ''}")
    return {word.lower() for word in _NAME_WORD.findall(names)}
