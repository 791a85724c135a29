"""Group elements that are guaranteed to have the same style, so that the CSS cascade is resolved once per group.

An element's style depends only on its lineage: the selectors that match it and those that match its ancestors. For
example, the items of a list share a lineage, as do the menus across a site's pages.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteloom.operators.groups import fold_groups
from siteloom.operators.joins import skew_join
from siteloom.session import get_slice_rows
from siteloom.sources.scratch import materialize

STYLE_KEY = ["site_id", "batch_no", "style_no"]

_PAGE_END_SENTINEL = ((2**31, 2**31, 0), ())


def deduplicate_styles(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lineage rows (selector, level) and element rows (file_id, ords) for each ``STYLE_KEY``.

    ``matches`` has the site_id, file_id, ord, last_ord and depth of the elements that each selector matches. ``level``
    is 0 for the element itself and increases towards the root: by 1 for a parent, and by 2 across unmatched elements.

    A large site's pages are hash-partitioned into independent batches, so no task processes the whole site.
    """
    n_batches = F.ceil(F.count("*") / get_slice_rows(matches.sparkSession)).alias(
        "n_batches"
    )
    with_batch_counts = skew_join(
        matches,
        matches.groupBy("site_id").agg(n_batches).where("n_batches > 1"),
        ["site_id"],
        "left",
    )
    styles = materialize(
        fold_groups(
            with_batch_counts.withColumn(
                "batch_no", F.zeroifnull(F.pmod(F.xxhash64("file_id"), "n_batches"))
            ),
            ["site_id", "batch_no"],
            ["file_id", "ord", "last_ord", "depth", "selector"],
            _deduplicate_lineages,
            "style_no int, selector string, level int, file_id bigint, ords array<int>",
            order=["file_id", "ord", "selector"],
        )
    )
    return (
        styles.where(F.isnotnull("level")).select(*STYLE_KEY, "selector", "level"),
        styles.where(F.isnotnull("file_id")).select(*STYLE_KEY, "file_id", "ords"),
    )


def _deduplicate_lineages(matches: Iterator[tuple]) -> Iterator[tuple]:
    """Number the distinct lineages in a batch. Yield each page's elements by style, then each style's lineage."""
    style_no_by_lineage: dict[tuple, int] = {}
    for file_id, page_matches in groupby(matches, itemgetter(0)):
        for style_no, ords in _group_elements_by_style(
            page_matches, style_no_by_lineage
        ).items():
            yield style_no, None, None, file_id, ords
    lineages = list(style_no_by_lineage)
    for style_no in range(len(lineages)):
        current_style_no, level = style_no, 0
        while current_style_no is not None:
            selectors, current_style_no, level_offset = lineages[current_style_no]
            yield from (
                (style_no, selector, level, None, None) for selector in selectors
            )
            level += level_offset


def _group_elements_by_style(
    page_matches: Iterator[tuple], style_no_by_lineage: dict[tuple, int]
) -> dict[int, list[int]]:
    """Group a page's elements by style in document order. A lineage is (selectors, ancestor style, level offset)."""

    def get_or_assign_style_no(*lineage: object) -> int:
        return style_no_by_lineage.setdefault(lineage, len(style_no_by_lineage))

    ords_by_style = defaultdict(list)
    ancestors = []
    next_ord = None
    for (element_ord, last_ord, depth), element_matches in chain(
        groupby(page_matches, itemgetter(1, 2, 3)), [_PAGE_END_SENTINEL]
    ):
        parent_style_no, level_offset = None, 0
        while ancestors and parent_style_no is None:
            ancestor_style_no, ancestor_last_ord, ancestor_depth = ancestors[-1]
            if unmatched_ords := range(
                next_ord, min(element_ord, ancestor_last_ord + 1)
            ):
                ords_by_style[get_or_assign_style_no((), ancestor_style_no, 2)].extend(
                    unmatched_ords
                )
                next_ord = unmatched_ords.stop
            if element_ord <= ancestor_last_ord:
                parent_style_no = ancestor_style_no
                level_offset = min(depth - ancestor_depth, 2)
            else:
                ancestors.pop()
        if selectors := tuple(match[4] for match in element_matches):
            style_no = get_or_assign_style_no(selectors, parent_style_no, level_offset)
            next_ord = element_ord + 1
            ords_by_style[style_no].append(element_ord)
            ancestors.append((style_no, last_ord, depth))
    return ords_by_style
