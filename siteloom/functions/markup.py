"""Column expressions that extract tags, attributes and comments from raw HTML, following browser tokenization rules.

Each regex skips whole comments, scripts and quoted values, so markup inside them is never matched. The patterns do
not backtrack, so parsing time is linear in the page length.
"""

import html
import re
from collections.abc import Callable, Collection, Iterator
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from siteloom.functions.text import null_to_empty

# Elements whose content is not markup, per the HTML standard: text with entities, verbatim text, or non-text content.
TEXT_ONLY_TAGS = ("textarea", "title")
VERBATIM_TAGS = ("iframe", "noembed", "noframes", "xmp")
RAW_TAGS = (*TEXT_ONLY_TAGS, *VERBATIM_TAGS, "script", "style", "template")
# Inside these elements, '/>' makes a tag self-closing, unlike in regular HTML.
FOREIGN_TAGS = ("svg", "math")

# Regex fragments compatible with both Java and Python. '(?>[x]*)' is equivalent to '[x]*+', but runs nearly twice as
# fast in Java.
SPACE = r" \t\n\f\r"
TAG_NAME = rf"[a-z](?>[^{SPACE}/>]*)"
NAME_END = rf"(?=[{SPACE}/>])"
RAW_TAG_NAME = f"(?:{'|'.join(RAW_TAGS)}){NAME_END}"
ATTRIBUTE_NAME = rf"[^{SPACE}/>](?>[^{SPACE}/=>]*)"
ATTRIBUTE = rf"""{ATTRIBUTE_NAME}(?:[{SPACE}]*+=[{SPACE}]*+(?:"[^"]*"?|'[^']*'?|[^{SPACE}>]*))?+"""
ATTRIBUTES = rf"(?:[{SPACE}/]+|{ATTRIBUTE})*+"
CAPTURED_VALUE = (
    rf"""(?:[{SPACE}]*+=[{SPACE}]*+["']?+((?<=")[^"]*|(?<=')[^']*|[^{SPACE}>]*))?"""
)
COMMENT_TEXT = r"(?:(?!-?>)(?:[^-]+|-(?!-!?>))*+)?+"
COMMENT_END = r"(?:-*+!?>)?+"

NAMED_VALUE = re.compile(f"({ATTRIBUTE_NAME}){CAPTURED_VALUE}")

# Markup that a regex alone cannot parse: templates can nest, and whether '<title/>' is empty depends on its context.
_NEEDS_CONTEXT = rf"(?i)<(?:template|{RAW_TAG_NAME}{ATTRIBUTES}(?<=/)>)"
_TAG_OR_SKIPPED = re.compile(
    rf"<(?P<end>/?)(?P<name>{TAG_NAME})(?P<attributes>{ATTRIBUTES})>|<!--{COMMENT_TEXT}|</?[a-z].*|<[!?/][^>]*",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ENTITY = re.compile(r"&(?:(#[0-9]+;?|#[xX][0-9a-fA-F]+;?)|([A-Za-z0-9]+[;=]?))")
# Python rejects integer strings with thousands of digits. Eight digits already exceed the Unicode range, so
# truncating to eight does not change the result.
_OVERLONG_NUMBER = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def may_have_tag(page: Column, tag: str) -> Column:
    """Check whether a page may contain the tag. This is a cheap prefilter for parsing, with no false negatives."""
    return page.rlike(f"(?i)<{tag}")


def may_have_class(page: Column, name: str) -> Column:
    """Check whether a page may use the class. No false negatives, even if it is encoded with numeric entities."""
    return page.contains(name) | page.contains("&#")


def extract_start_tags(page: Column, tags: Collection[str] | None = None) -> Column:
    """Extract start tags with the given names, verbatim and in document order; defaults to all tags with attributes.

    For elements whose content is not markup, the raw content is included after the start tag.
    """
    return _find_all(
        page, f"<(?:{'|'.join(tags)}){NAME_END}" if tags else f"<{TAG_NAME}(?!>)"
    )


def comments(page: Column) -> Column:
    """Extract the text of each HTML comment. An unterminated comment extends to the end of the page."""
    return F.transform(
        _find_all(page, "<!--"), lambda comment: F.substr(comment, F.lit(5))
    )


def raw_content(start_tag: Column) -> Column:
    """Return the undecoded content of a raw element from ``extract_start_tags``, or '' for other elements."""
    return F.regexp_extract(start_tag, f"(?is)^<{RAW_TAG_NAME}{ATTRIBUTES}>(.*)", 1)


def tag_name(start_tag: Column) -> Column:
    """Return the lowercase name of a tag from ``extract_start_tags``."""
    return F.lower(F.regexp_extract(start_tag, f"(?i)^<({TAG_NAME})", 1))


def attribute(name: str, start_tag: Column) -> Column:
    """Return the undecoded value of the first ``name`` attribute in a tag from ``extract_start_tags``, or null."""
    name_pattern = f"{re.escape(name)}(?=[{SPACE}/=>])"
    pattern = f"(?i)^<{TAG_NAME}(?:[{SPACE}/]+|(?!{name_pattern}){ATTRIBUTE})*+{name_pattern}{CAPTURED_VALUE}"
    return F.get(F.regexp_extract_all(start_tag, F.lit(pattern), 1), 0)


def normalize_markup(text: str) -> str:
    """Normalize line endings to LF, as browsers do, and truncate numeric entities that are too long to decode."""
    return _OVERLONG_NUMBER.sub(r"&#\1", text).replace("\r\n", "\n").replace("\r", "\n")


def iter_active_tags(page: str) -> Iterator[tuple[re.Match, bool]]:
    """Yield ``(tag, is_self_closing)`` for each start or end tag outside comments, raw content and templates."""
    position = 0
    template_depth = 0
    foreign_stack = [""]
    while tag := _TAG_OR_SKIPPED.search(page, position):
        position = tag.end()
        name = (tag["name"] or "").lower()
        if tag["end"]:
            template_depth = max(0, template_depth - (name == "template"))
            if name in foreign_stack:
                del foreign_stack[-1 - foreign_stack[::-1].index(name) :]
        is_self_closing = tag[0].endswith("/>") and (
            name in FOREIGN_TAGS or foreign_stack[-1] in FOREIGN_TAGS
        )
        if name and not template_depth:
            yield tag, is_self_closing
        if tag["end"] or is_self_closing:
            continue
        if name in (*FOREIGN_TAGS, "foreignobject"):
            foreign_stack.append(name)
        elif name == "template":
            template_depth += 1
        elif name in RAW_TAGS:
            position = (
                re.compile(rf"(?ai)</{name}{NAME_END}|\Z")
                .search(page, position)
                .start()
            )


def simplify_markup(page: str) -> str:
    """Return an equivalent, regex-parsable page by emptying templates and adding end tags to self-closing raw tags."""
    if not re.search(_NEEDS_CONTEXT, page):
        return page
    parts, position, in_template = [], 0, False
    for tag, is_self_closing in iter_active_tags(page):
        name = tag["name"].lower()
        parts.append(page[tag.start() if in_template else position : tag.end()])
        if is_self_closing and name in RAW_TAGS:
            parts.append(f"</{name}>")
        position = tag.end()
        in_template = name == "template" and not (tag["end"] or is_self_closing)
    return "".join(parts) + ("" if in_template else page[position:])


def decode_attribute(written: str) -> str:
    """Decode entities in an attribute value. Unlike in text, only whole names match, so '?a=1&copy=2' is preserved."""
    return _ENTITY.sub(
        lambda match: (
            html.unescape(match[0]) if match[1] else html5.get(match[2], match[0])
        ),
        written,
    )


def decode_all(values: Column, decoder: Callable[[str], str]) -> Column:
    """Decode an array of values. Spark has no HTML entity table, so the few arrays that need it use a Python UDF."""

    @F.arrow_udf(ArrayType(StringType()))
    def decode_entities(batch: pa.Array) -> pa.Array:
        decoded = [
            items and [item and decoder(normalize_markup(item)) for item in items]
            for items in batch.to_pylist()
        ]
        return pa.array(decoded, pa.list_(pa.string()))

    needs_decoding = F.exists(
        values, lambda value: value.contains("&") | value.contains("\r")
    )
    return F.coalesce(decode_entities(F.when(needs_decoding, values)), values)


def _find_all(page: Column, prefix_pattern: str) -> Column:
    """Return markup tokens starting with ``prefix_pattern``; empty for a null page. Parsing stops at a truncated tag."""

    @F.arrow_udf(StringType())
    def simplify_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [text and simplify_markup(text) for text in pages.to_pylist()], pa.string()
        )

    # Only the few pages that need context-aware parsing are serialized to the Python UDF.
    simplified_page = F.coalesce(
        simplify_pages(F.when(page.rlike(_NEEDS_CONTEXT), page)), null_to_empty(page)
    )
    pattern = rf"(?i)\G(?:[^<]+|(?!{prefix_pattern}){_build_markup_pattern('passed')})*+({_build_markup_pattern('found')})"
    return F.regexp_extract_all(simplified_page, F.lit(pattern), 2)


def _build_markup_pattern(group_name: str) -> str:
    """Build a regex for one token: a '<' and the span after it in which no other markup can start.

    The pattern has a single capture group, named ``group_name``.
    """
    token_patterns = {
        "end tag": f"/{TAG_NAME}{ATTRIBUTES}>",
        "raw element": rf"(?<{group_name}>{RAW_TAG_NAME}){ATTRIBUTES}>(?:[^<]+|<(?!/\k<{group_name}>{NAME_END}))*+",
        "start tag": f"{TAG_NAME}{ATTRIBUTES}>",
        "comment": f"!--{COMMENT_TEXT}",
        "declaration": "(?:[!?]|/(?![a-z]))[^>]*",
        "plain text": "(?![a-z/])",
    }
    return f"<(?>{'|'.join(token_patterns.values())})"
