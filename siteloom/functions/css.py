"""Column expressions for parsing and formatting CSS."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteloom.functions.text import join_text, empty_to_null, replace_text

# Vendor prefixes in output order. The unprefixed form comes last so that it takes precedence.
VENDOR_PREFIXES = ("-moz-", "-webkit-", "-ms-", "")

# Replacements for characters that legacy browsers cannot parse in a data URL. '%' must precede the other
# percent-encoded characters to avoid double encoding.
SVG_ESCAPES = {
    '"': "'",
    "%": "%25",
    "<": "%3C",
    ">": "%3E",
    "&": "%26",
    "#": "%23",
    "{": "%7B",
    "}": "%7D",
    ";": "%3B",
}

# Minimum bottom padding of a box, in the padding's own unit.
MIN_PADDING = 0.1

_LENGTH = r"(?i)^([0-9]{1,12}|[0-9]{0,12}\.[0-9]+)([a-z]*|%)\z"
_IMPORTANT = r"(?i)\s*!\s*important\s*\z"
_QUOTED = r"""(?:"[^"\n]*+"|'[^'\n]*+')"""
_IMPORT = rf"""@import\s+(?:url\(\s*)?({_QUOTED}|(?<=\()[^"')]*+(?=\)))"""
# Also match comments and strings so that any @import inside them is skipped.
_IMPORT_OR_SKIPPED = rf"(?s){_IMPORT}|/\*.*?(?:\*/|\z)|{_QUOTED}"


def svg_data_url(svg: Column) -> Column:
    """Encode SVG markup as a CSS ``url("data:...")`` value."""
    escaped = reduce(
        lambda text, pair: replace_text(text, *pair), SVG_ESCAPES.items(), svg
    )
    return join_text('url("data:image/svg+xml;charset=utf8,', escaped, '")')


def keyframes_rule(prefix: Column, name: Column) -> Column:
    """Build the ``@keyframes`` rule header for a vendor prefix."""
    return join_text("@", prefix, "keyframes ", name)


def format_value(items: Column) -> Column:
    """Join the non-null items into a comma-separated CSS value; return '' if there are none."""
    return F.concat_ws(", ", items)


def format_declaration(name: Column, items: Column) -> Column:
    """Format a CSS declaration as ``name: item, item;``."""
    return join_text(name, ": ", format_value(items), ";")


def is_important(value: Column) -> Column:
    """Check whether a value ends with '!important'."""
    return value.rlike(_IMPORTANT)


def strip_important(value: Column) -> Column:
    """Remove a trailing '!important' from a value."""
    return F.regexp_replace(value, _IMPORTANT, "")


def length_of(value: Column) -> Column:
    """Parse a CSS length such as '1.5rem' into a struct (amount, unit), or null if invalid. Only 0 may be unitless."""
    amount = F.regexp_extract(value, _LENGTH, 1).try_cast("double")
    unit = empty_to_null(F.lower(F.regexp_extract(value, _LENGTH, 2)))
    return F.when(
        unit.isNotNull() | (amount == 0),
        F.struct(amount.alias("amount"), unit.alias("unit")),
    )


def format_length(amount: Column, unit: Column) -> Column:
    """Format a CSS length with up to five decimal places."""
    return F.concat_ws(
        "",
        F.regexp_replace(
            amount.try_cast("decimal(25, 5)").cast("string"), r"\.?0+\z", ""
        ),
        unit,
    )


def extract_class_names(selector: Column) -> Column:
    """Extract the distinct class names from a selector."""
    return F.array_distinct(
        F.regexp_extract_all(selector, F.lit(r"\.([A-Za-z_][A-Za-z0-9_-]*)"), 1)
    )


def extract_import_urls(stylesheet: Column) -> Column:
    """Extract the URLs from a stylesheet's ``@import`` rules, stripping surrounding quotes."""
    urls = F.filter(
        F.regexp_extract_all(stylesheet, F.lit(_IMPORT_OR_SKIPPED), 1),
        lambda url: url != "",
    )
    return F.transform(urls, lambda url: F.regexp_replace(url, r"""^["']|["']\z""", ""))
