"""Parse each page's HTML into an ``elements`` array. Each page stays a single row, so no shuffle is needed.

Use ``scan_tags`` when only tags and attributes are needed; it scans the HTML with built-in Spark functions.
``parse_pages`` also resolves element nesting, which requires sending the HTML to Python workers.
"""

import html
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siteloom.functions.markup import (
    NAMED_VALUE,
    attribute,
    decode_all,
    decode_attribute,
    raw_content,
    extract_start_tags,
    tag_name,
)
from siteloom.operators.nesting import ELEMENT_FIELDS, PageTree

# Request this pseudo-attribute to get a map of all of an element's attributes.
ALL_ATTRIBUTES = "all_attributes"

_PAGES_PER_BATCH = 256
# Most tags repeat across a site's pages, so each task caches this many parsed attribute strings.
_TAG_CACHE_SIZE = 4096


def scan_tags(
    pages: DataFrame,
    tags: Collection[str] | None,
    attributes: Sequence[str],
    texts: bool = False,
) -> DataFrame:
    """Replace ``content`` with an ``elements`` array of the elements matching ``tags``, in document order.

    Each element has its ``tag`` and the requested attributes. If ``tags`` is None, every element with at least one
    attribute is included. If ``texts`` is True, titles and textareas also include their ``text``.
    """
    readers = {
        name: (partial(attribute, name), decode_attribute) for name in attributes
    }
    if texts:
        readers["text"] = (raw_content, html.unescape)
    raw_cols = {
        f"_{name}": F.transform("_tags", read) for name, (read, _) in readers.items()
    }
    decoded_cols = [
        decode_all(F.col(f"_{name}"), decode).alias(name)
        for name, (_, decode) in readers.items()
    ]
    elements = F.arrays_zip(F.transform("_tags", tag_name).alias("tag"), *decoded_cols)
    scanned = pages.withColumn(
        "_tags", extract_start_tags(F.col("content"), tags)
    ).withColumns(raw_cols)
    # The explode blocks predicate pushdown; otherwise downstream filters would rescan the HTML.
    return scanned.withColumn("elements", F.explode(F.array(elements))).drop(
        "content", "_tags", *raw_cols
    )


def parse_pages(
    pages: DataFrame,
    tags: Collection[str] | None = None,
    attributes: Sequence[str] = (),
    text_within: str | None = None,
) -> DataFrame:
    """Replace ``content`` with a flattened DOM tree in ``elements`` and, optionally, its text nodes in ``texts``.

    ``elements`` lists the elements matching ``tags`` (all by default) in document order. Each has its ``tag``, its
    array ``index``, the indexes of its ``parent`` and ``last`` descendant, its ``depth`` and ``sibling_no`` (all
    relative to the listed elements), the slice of ``texts`` it encloses (``text_from`` to ``text_to``), and one
    field per requested attribute. ``texts`` holds the text nodes inside ``text_within`` elements.
    Request only what the job needs to reduce its cost.
    """
    attr_types = {
        name: "map<string, string>" if name == ALL_ATTRIBUTES else "string"
        for name in attributes
    }
    ddl = ", ".join(
        [
            ELEMENT_FIELDS,
            *[f"`{name}`: {data_type}" for name, data_type in attr_types.items()],
        ]
    )
    schema = StructType.fromDDL(
        f"elements array<struct<{ddl}>>"
        + (", texts array<string>" if text_within else "")
    )
    arrow_schema = to_arrow_schema(schema)
    included_tags = None if tags is None else frozenset(tags)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser_args = included_tags, make_attribute_reader(attributes), text_within
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                chunk = batch.slice(start, _PAGES_PER_BATCH)
                trees = [
                    PageTree(content or "", *parser_args)
                    for content in chunk["content"].to_pylist()
                ]
                for field in arrow_schema:
                    values = pa.array(
                        [getattr(tree, field.name) for tree in trees], field.type
                    )
                    chunk = chunk.append_column(field, values)
                yield chunk.drop_columns("content")

    return pages.mapInArrow(
        parse_batches, StructType(pages.drop("content").schema.fields + schema.fields)
    )


def page_columns(parsed: DataFrame) -> list[str]:
    """Return the page's column names, excluding those added by parsing."""
    return [name for name in parsed.columns if name not in ("elements", "texts")]


def explode_records(
    parsed: DataFrame, records: Column, pos_col: str = "ord"
) -> DataFrame:
    """Explode ``records`` into one row per struct, with the page columns, zero-based position and struct fields."""
    columns = page_columns(parsed)
    return parsed.select(
        *columns, F.posexplode(records).alias(pos_col, "_record")
    ).select(*columns, pos_col, "_record.*")


def make_attribute_reader(names: Sequence[str]) -> Callable[[str], tuple]:
    """Return a ``PageTree`` reader for the named attributes. Create one per task, since it caches its results."""
    return lru_cache(_TAG_CACHE_SIZE)(partial(_parse_attribute_values, names))


def _parse_attribute_values(names: Sequence[str], written: str) -> tuple:
    """Return the decoded values of the named attributes, using the first occurrence of any duplicate."""
    values = {
        name.lower(): decode_attribute(value)
        for name, value in reversed(NAMED_VALUE.findall(written))
    }
    return tuple(
        values if name == ALL_ATTRIBUTES else values.get(name) for name in names
    )
