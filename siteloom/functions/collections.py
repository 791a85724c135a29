"""Column expressions for arrays and nested maps."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteloom.functions.text import replace_text


def literal_array(values: Iterable) -> Column:
    """Build an array column from literal values."""
    return F.array(*[F.lit(value) for value in values])


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it while iterating over an array."""
    return F.transform(F.array(value), func)[0]


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first item matching ``predicate``, or null."""
    return F.get(F.filter(items, predicate), 0)


def running_last_match_index(
    items: Column, predicate: Callable[[Column], Column]
) -> Column:
    """For each item, return the index of the last ``predicate`` match at or before it, or null. Runs in linear time."""

    def forward_fill(match_indices: Column) -> Column:
        starts = F.concat(F.array(F.lit(None)), match_indices)
        ends = F.array_append(match_indices, F.size(items))
        return F.flatten(
            F.zip_with(
                starts,
                ends,
                lambda start, end: F.array_repeat(start, end - F.zeroifnull(start)),
            )
        )

    return evaluate_once(
        F.array_compact(F.transform(items, lambda item, i: F.when(predicate(item), i))),
        forward_fill,
    )


def replace_in_items(items: Column, search: str, replacement: str = "") -> Column:
    """Replace a literal substring in each array item, preserving nulls."""
    return F.transform(items, lambda item: replace_text(item, search, replacement))


def remove_nth(items: Column, n: Column) -> Column:
    """Remove the nth item (1-based; negative values count from the end). Return null if ``n`` is out of range."""
    size = F.array_size(items)
    index = F.when(n > 0, n - 1).otherwise(size + n)
    return F.when(index.between(0, size - 1), F.filter(items, lambda _, i: i != index))


def lookup_path(nested_map: Column, path: Column) -> Column:
    """Look up a key path in a map of string maps, skipping one leading null key.

    Returns a struct with ``value`` set if the path resolves to a string, or the sorted ``keys`` if it resolves to a
    map. Both fields are null if the path does not exist.
    """
    offset = ((F.array_size(path) > 0) & F.get(path, 0).isNull()).cast("int")
    depth = F.array_size(path) - offset
    inner_map = F.try_element_at(nested_map, F.get(path, offset))
    keys = F.when(depth == 0, F.map_keys(nested_map)).when(
        depth == 1, F.map_keys(inner_map)
    )
    return F.struct(
        F.when(depth == 2, F.try_element_at(inner_map, F.get(path, offset + 1))).alias(
            "value"
        ),
        F.sort_array(keys).alias("keys"),
    )
