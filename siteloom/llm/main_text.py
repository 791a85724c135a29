"""Main text extraction that removes the boilerplate lines a web page shares with nearby pages on the same host."""

from bisect import bisect_left, bisect_right
from collections import Counter, deque, namedtuple
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siteloom.llm.alignment import lcs_positions
from siteloom.llm.frames import (
    broadcast,
    iter_chunk_slices,
    sanitize_utf8,
    get_shuffle_partitions,
)
from siteloom.llm.page_lines import ATTRIBUTES, INSIDE, UNMARKED, extract_page_lines
from siteloom.llm.url_filter import url_host, url_path
from siteloom.operators.groups import python_values
from siteloom.operators.joins import skew_join
from siteloom.operators.markup import make_attribute_reader
from siteloom.operators.nesting import PageTree
from siteloom.sources.scratch import materialize

# Number of same-host paths on each side of a page, in sort order, that the page is compared with.
NEIGHBOUR_RADIUS = 4

_PAGES_PER_BATCH = 128
_Page = namedtuple("_Page", "digest host key lines slice rank is_judged")


class _SliceBoundaries(NamedTuple):
    """Bounds of each slice (range partition): its first (key, digest) and the keys ``NEIGHBOUR_RADIUS`` beyond it."""

    before: list[str]
    at: list[tuple[str, bytes]]
    after: list[str]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of each page (page_id, url, html) as (page_id, url, text), with blank lines between blocks.

    ``extract_page_lines`` drops content that the markup identifies as menus, ads, comments and similar, which often
    varies between pages. Unmarked template content is detected by diffing: a page's lines are aligned with each
    neighbour's by longest common subsequence, and a line is removed if the two nearest neighbours or a majority share
    it. Articles can also share quoted lines, so inside a marked article a line is removed only if all neighbours, and
    at least ``NEIGHBOUR_RADIUS``, contain it. A neighbour that contains every line of the page is treated as a longer
    copy and ignored.

    Before neighbours are selected, empty pages are excluded and same-host pages with identical lines are deduplicated.
    Pages with the same path are versions of one page, regardless of query string. Each version is compared only with
    the nearest other paths. Each of those paths is represented by a reference page: its version with the most lines,
    with ties broken by the largest digest.

    The text is '' if the HTML is null or no lines remain. Pages with no host or no neighbours are filtered by markup
    only. Each input row, including duplicates, produces one output row. Other columns are ignored, and empty input
    returns an empty result.

    Each page is parsed once and materialized. Line hashes are range-partitioned by URL into evenly sized slices,
    regardless of host skew. Pages near a boundary are replicated to the adjacent slice, so the result is independent
    of the partitioning. The line text is shuffled at most once, to join it with the template masks.
    """
    url = sanitize_utf8(F.col("url"))
    key = F.concat(url_host(url), F.lit("/"), F.substr(url_path(url), F.lit(2)))
    cleaned = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        sanitize_utf8(F.col("html")).alias("html"),
    )
    added = StructType.fromDDL("lines array<string>, places array<tinyint>")
    parse = partial(_parse_pages, added=to_arrow_schema(added))
    parsed = cleaned.mapInArrow(
        parse, StructType([*cleaned.drop("html").schema, *added])
    )
    digest = F.unhex(
        F.sha2(F.concat(url_host(url), F.lit("/"), F.array_join("lines", "\n")), 256)
    )
    materialized = materialize(parsed.withColumn("digest", digest))
    candidates = materialized.where(
        (url_host(url) != "") & (F.size("lines") > 0)
    ).withColumn("key", key)

    def is_main_text(line: Column, position: Column) -> Column:
        region = F.col("places")[position]
        mask = F.col("verdicts")[position]
        return region.isin(INSIDE, UNMARKED) & ~F.bit_get(mask, region).eqNullSafe(1)

    with_masks = skew_join(
        materialized,
        materialize(_detect_template_lines(candidates)),
        ["digest"],
        "left",
    )
    return with_masks.select(
        "page_id",
        "url",
        F.array_join(F.filter("lines", is_main_text), "\n\n").alias("text"),
    )


def _parse_pages(
    batches: Iterator[pa.RecordBatch], added: pa.Schema
) -> Iterator[pa.RecordBatch]:
    read_attributes = make_attribute_reader(ATTRIBUTES)
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["html"])
    ):
        parsed = (
            extract_page_lines(PageTree(html, None, read_attributes))
            for html in python_values(chunk["html"])
        )
        for field, values in zip(added, zip(*parsed)):
            chunk = chunk.append_column(field, pa.array(values, field.type))
        yield chunk.drop_columns("html")


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per digest with its hashed ``lines`` and ``key``. ``is_witness`` flags a key's reference page."""
    versions = pages.select(
        "key", "digest", F.size("lines").alias("n_lines")
    ).distinct()
    with_counts = skew_join(
        versions, versions.groupBy("key").count().where("count > 1"), ["key"], "left"
    )
    # Assign duplicates across paths to the path with the most versions, which would otherwise flag them as template.
    key = F.min_by("key", F.struct(-F.coalesce("count", F.lit(1)), "key")).alias("key")
    canonical = materialize(with_counts.groupBy("digest", "n_lines").agg(key))
    longest_versions = canonical.groupBy("key").agg(
        F.max_by("digest", F.struct("n_lines", "digest")).alias("digest")
    )
    references = longest_versions.select("digest", F.lit(True).alias("is_witness"))
    line_hashes = pages.select(
        "digest", F.transform("lines", lambda line: F.xxhash64(line)).alias("lines")
    )
    deduped = line_hashes.dropDuplicates(["digest"]).join(
        canonical.drop("n_lines"), "digest"
    )
    return deduped.join(references, "digest", "left").fillna({"is_witness": False})


def _detect_template_lines(pages: DataFrame) -> DataFrame:
    """Return the ``_compute_template_masks`` result for each digest with at least one possible template line."""
    deduped = materialize(_deduplicate_pages(pages))
    boundaries = _compute_slice_boundaries(deduped.select("key", "digest"))
    added = StructType.fromDDL("home int, slices array<int>")
    assign = partial(
        _assign_slices,
        cuts=broadcast(pages.sparkSession, boundaries),
        added=to_arrow_schema(added),
    )
    sliced = deduped.mapInArrow(
        assign, StructType([*deduped.schema, *added])
    ).withColumn("slice", F.explode("slices"))
    rank = F.dense_rank().over(Window.partitionBy("slice").orderBy("key"))
    ranked = (
        sliced.drop("slices")
        .repartitionById(max(len(boundaries.at), 1), "slice")
        .withColumn("rank", rank)
    )
    roles = F.array_compact(
        F.array(
            F.when(F.col("is_witness"), False),
            F.when(F.col("slice") == F.col("home"), True),
        )
    )
    with_roles = ranked.withColumn("is_judged", F.explode(roles)).withColumn(
        "host", F.substring_index("key", "/", 1)
    )
    # Sort each page to evaluate just after its last reference page, so a task buffers only a few pages at a time.
    sort_key = F.col("rank") + NEIGHBOUR_RADIUS * F.col("is_judged").cast("int")
    ordered = with_roles.select(*_Page._fields).sortWithinPartitions(
        "slice", sort_key, "is_judged"
    )
    output_schema = StructType.fromDDL("digest binary, verdicts array<tinyint>")
    return ordered.mapInArrow(
        partial(_diff_slices, row_type=pa.struct(to_arrow_schema(output_schema))),
        output_schema,
    )


def _compute_slice_boundaries(pages: DataFrame) -> _SliceBoundaries:
    """Range-partition only the keys and digests, and collect the first and last few distinct keys of each partition."""

    def extract_boundary_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        boundary_keys, first_digest = [], None
        for batch in filter(len, batches):
            first_digest = first_digest or batch["digest"][0].as_py()
            boundary_keys = list(
                dict.fromkeys([*boundary_keys, *python_values(batch["key"])])
            )
            del boundary_keys[NEIGHBOUR_RADIUS + 1 : -NEIGHBOUR_RADIUS - 1]
        if boundary_keys:
            yield pa.record_batch({"keys": [boundary_keys], "digest": [first_digest]})

    partitioned = pages.repartitionByRange(
        get_shuffle_partitions(pages.sparkSession), "key", "digest"
    )
    rows = (
        partitioned.sortWithinPartitions("key", "digest")
        .mapInArrow(extract_boundary_keys, "keys array<string>, digest binary")
        .collect()
    )
    bounds = sorted(((keys[0], bytes(digest)), keys) for keys, digest in rows)
    sorted_keys = sorted({key for _, keys in bounds for key in keys})

    def shift_key(key: str, offset: int) -> str:
        return sorted_keys[
            min(max(bisect_left(sorted_keys, key) + offset, 0), len(sorted_keys) - 1)
        ]

    before, after = (
        [shift_key(keys[end], offset) for _, keys in bounds]
        for end, offset in ((0, -NEIGHBOUR_RADIUS), (-1, NEIGHBOUR_RADIUS))
    )
    return _SliceBoundaries(before, [start for start, _ in bounds], after)


def _assign_slices(
    batches: Iterator[pa.RecordBatch], cuts: Broadcast, added: pa.Schema
) -> Iterator[pa.RecordBatch]:
    before, at, after = cuts.value

    def find_slices(
        key: str, digest: bytes, is_reference: bool
    ) -> tuple[int, list[int]]:
        primary = bisect_right(at, (key, digest)) - 1
        return primary, (
            list(range(bisect_left(after, key), bisect_right(before, key)))
            if is_reference
            else [primary]
        )

    for batch in filter(len, batches):
        assignments = map(
            find_slices,
            *[batch[name].to_pylist() for name in ("key", "digest", "is_witness")],
        )
        for field, values in zip(added, zip(*assignments)):
            batch = batch.append_column(field, pa.array(values, field.type))
        yield batch


def _diff_slices(
    batches: Iterator[pa.RecordBatch], row_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(i, _PAGES_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _PAGES_PER_BATCH)
    )
    pages = (
        _Page(*row)
        for chunk in chunks
        for row in zip(*map(python_values, chunk.columns))
    )
    page_masks = (
        (page.digest, masks)
        for _, slice_pages in groupby(pages, lambda page: page.slice)
        for page, neighbours in _with_neighbours(slice_pages)
        if any(masks := _compute_template_masks(page, neighbours))
    )
    for chunk in batched(page_masks, _PAGES_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))


def _with_neighbours(pages: Iterable[_Page]) -> Iterator[tuple[_Page, list[_Page]]]:
    """Yield each page to evaluate with its neighbouring reference pages on the same host, nearest first."""
    window = deque(maxlen=2 * NEIGHBOUR_RADIUS + 1)
    for page in pages:
        if page.is_judged:
            neighbours = (
                other
                for other in window
                if other.host == page.host
                and 0 < abs(other.rank - page.rank) <= NEIGHBOUR_RADIUS
            )
            yield page, sorted(neighbours, key=partial(_distance, page))
        else:
            window.append(page)


def _distance(page: _Page, other: _Page) -> tuple[int, int]:
    """Return a sort key that orders by longest common path prefix, then by smallest rank difference."""
    return -len(commonprefix([page.key, other.key])), abs(other.rank - page.rank)


def _compute_template_masks(page: _Page, neighbours: list[_Page]) -> list[int]:
    """Return a bitmask per line, with one bit for each markup region in which the line counts as template.

    Each region needs its own bit because duplicate pages may mark up the same line differently.
    """
    alignments = (lcs_positions(page.lines, other.lines) for other in neighbours)
    partial_matches = [
        positions for positions in alignments if len(positions) < len(page.lines)
    ]
    votes = Counter(chain(*partial_matches))
    nearest_votes = Counter(chain(*partial_matches[:2]))
    masks = [0] * len(page.lines)
    for position, n_votes in votes.items():
        in_all = n_votes >= max(len(partial_matches), NEIGHBOUR_RADIUS)
        in_most = nearest_votes[position] == 2 or 2 * n_votes > len(partial_matches)
        masks[position] = in_all << INSIDE | in_most << UNMARKED
    return masks
