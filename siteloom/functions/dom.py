"""Column expressions for traversing the DOM of a parsed page.

They read the ``elements`` and ``texts`` columns added by ``operators.markup``. Each page is a single row, so no
shuffle is needed. Use them inside ``transform`` or ``filter`` and explode afterwards: exploding first would copy the
whole page into every row.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteloom.functions.collections import find_first, evaluate_once
from siteloom.functions.text import has_token

Test = Callable[[Column], Column]


def is_tag(*tags: str) -> Test:
    """Return a predicate matching elements with any of the given tag names."""
    return lambda element: element["tag"].isin(*tags)


def has_class(name: str) -> Test:
    """Return a predicate matching elements that have this exact class token."""
    return lambda element: has_token(element["class"], name)


def element_at(index: Column) -> Column:
    """Return the element at ``index`` in document order, or null if the index is null."""
    return F.get("elements", index)


def select_all(predicate: Test) -> Column:
    """Return all elements matching ``predicate``, in document order."""
    return F.filter("elements", predicate)


def select_first(predicate: Test) -> Column:
    """Return the first element matching ``predicate``, or null."""
    return find_first(F.col("elements"), predicate)


def parent(element: Column) -> Column:
    """Return the element's parent, or null."""
    return element_at(element["parent"])


def descendants(element: Column) -> Column:
    """Return the element's descendants in document order."""
    return evaluate_once(
        element,
        lambda node: F.slice(
            "elements", node["index"] + 2, node["last"] - node["index"]
        ),
    )


def closest(element: Column, predicate: Test) -> Column:
    """Return the nearest ancestor matching ``predicate``, or null."""
    return F.aggregate(
        _steps_to_root(element),
        parent(element),
        lambda ancestor, _: F.when(predicate(ancestor), ancestor).otherwise(
            parent(ancestor)
        ),
    )


def map_with_container(
    predicate: Test, is_container: Test, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(element, nearest_container)`` to each element that matches ``predicate`` and has a container."""
    pairs = F.transform(
        select_all(predicate),
        lambda element: F.array(element, closest(element, is_container)),
    )
    return F.transform(
        F.filter(pairs, lambda pair: pair[1].isNotNull()),
        lambda pair: func(pair[0], pair[1]),
    )


def count_ancestors(element: Column, predicate: Test) -> Column:
    """Count the ancestors matching ``predicate``."""

    def visit_ancestor(acc: Column, _: Column) -> Column:
        ancestor = element_at(acc["at"])
        return F.struct(
            ancestor["parent"].alias("at"),
            (acc["n"] + predicate(ancestor).cast("int")).alias("n"),
        )

    initial_state = F.struct(element["parent"].alias("at"), F.lit(0).alias("n"))
    return F.aggregate(_steps_to_root(element), initial_state, visit_ancestor)["n"]


def text_between(start: Column, end: Column) -> Column:
    """Return the page text between two ``text_from`` or ``text_to`` offsets, or null if ``start`` is null."""
    return F.array_join(
        F.slice("texts", start + 1, F.greatest(end - start, F.lit(0))), ""
    )


def text_of(element: Column) -> Column:
    """Return the element's untrimmed text content without tags, or null if the element is null."""
    return evaluate_once(
        element, lambda node: text_between(node["text_from"], node["text_to"])
    )


def _steps_to_root(element: Column) -> Column:
    return F.array_repeat(F.lit(0), element["depth"])
