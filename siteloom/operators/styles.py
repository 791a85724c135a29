"""Compile style declarations into stylesheets, resolving theme values, breakpoint queries and vendor prefixes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions.collections import lookup_path
from siteloom.functions.css import (
    MIN_PADDING,
    VENDOR_PREFIXES,
    format_declaration,
    is_important,
    keyframes_rule,
    length_of,
    format_length,
    format_value,
    strip_important,
)
from siteloom.functions.ranges import (
    intersect_all,
    media_intervals,
    build_media_query,
    matching_intervals,
    query_name,
    query_operator,
)
from siteloom.functions.text import ascii_lower, join_text, split_tokens
from siteloom.operators.joins import skew_join
from siteloom.operators.ranges import is_range
from siteloom.operators.sequences import Sequences, next_value, latest
from siteloom.operators.variants import expand_variants, fan_out, prefixes_if

# The media query emitted for a breakpoint with neither bounds nor a raw query. It never matches.
NEVER_MEDIA = "not all"
# For each box side, the indices to try, in fallback order, in a CSS shorthand of one to four lengths.
_SHORTHAND_INDICES_BY_SIDE = {
    "top": [0],
    "right": [1, 0],
    "bottom": [2, 0],
    "left": [3, 1, 0],
}


def with_theme_token(decls: DataFrame, sites: DataFrame) -> DataFrame:
    """Add a ``token`` struct (value, keys) by looking up each declaration's ``token_path`` in its site's theme."""
    decls_with_theme = skew_join(
        decls, sites.select("site_id", "theme"), ["site_id"], "left"
    )
    return decls_with_theme.withColumn(
        "token", lookup_path(F.col("theme"), F.col("token_path"))
    ).drop("theme")


def with_theme_values(decls: DataFrame, sites: DataFrame) -> DataFrame:
    """Replace ``value_items`` with the theme value where ``token_path`` is set, and drop null items."""
    items = F.when(F.col("token_path").isNull(), F.col("value_items")).otherwise(
        F.array("token.value")
    )
    return (
        with_theme_token(decls, sites)
        .withColumn("value_items", F.array_compact(items))
        .drop("token")
    )


def resolve_query_conditions(decls: DataFrame, breakpoints: DataFrame) -> DataFrame:
    """Return one row (decl_id, query_no, condition) per declaration query.

    ``condition`` holds the query's ``op`` and the site's style ``breakpoint`` it references, which is null if undefined.
    """
    style_breakpoints = breakpoints.where(F.col("origin") == "style").select(
        "site_id", "bp_name", F.struct("lo", "hi", "raw_query").alias("breakpoint")
    )
    queries = decls.select(
        "decl_id", "site_id", F.posexplode("queries").alias("query_no", "query")
    )
    joined = skew_join(
        queries.withColumn("bp_name", query_name(F.col("query"))),
        style_breakpoints,
        ["site_id", "bp_name"],
        "left",
    )
    condition = F.struct(query_operator(F.col("query")).alias("op"), "breakpoint")
    return joined.select("decl_id", "query_no", condition.alias("condition"))


def with_conditions(decls: DataFrame, breakpoints: DataFrame) -> DataFrame:
    """Add a ``conditions`` array with each declaration's ``resolve_query_conditions`` results, outermost first."""
    sorted_conditions = F.sort_array(F.collect_list(F.struct("query_no", "condition")))[
        "condition"
    ]
    conditions_by_decl = (
        resolve_query_conditions(decls, breakpoints)
        .groupBy("decl_id")
        .agg(sorted_conditions.alias("conditions"))
    )
    return decls.join(conditions_by_decl, "decl_id", "left").withColumn(
        "conditions", F.coalesce("conditions", F.array())
    )


def condition_media(condition: Column) -> Column:
    """Return the media query for an element of ``conditions``, or null if it cannot be translated."""
    bp = condition["breakpoint"]
    return build_media_query(condition["op"], bp["lo"], bp["hi"], bp["raw_query"])


def condition_intervals(conditions: Column, raw: bool = False) -> Column:
    """Intersect the width intervals of all ``conditions``. Null unless each is a range or, if ``raw``, a raw width query."""

    def to_intervals(condition: Column) -> Column:
        bp = condition["breakpoint"]
        range_intervals = F.when(
            is_range(bp), matching_intervals(condition["op"], bp["lo"], bp["hi"])
        )
        return (
            range_intervals.otherwise(media_intervals(bp["raw_query"]))
            if raw
            else range_intervals
        )

    return intersect_all(F.transform(conditions, to_intervals))


def resolve_declarations(
    decls: DataFrame, sites: DataFrame, breakpoints: DataFrame
) -> DataFrame:
    """Resolve theme values into ``value_items``, and add ``conditions`` and a rejection ``reason`` (null if valid)."""
    reason = F.when(F.get("value_items", 0).isNull(), "no_value").when(
        F.exists("conditions", lambda condition: condition["breakpoint"].isNull()),
        "unknown_breakpoint",
    )
    return with_theme_values(with_conditions(decls, breakpoints), sites).withColumn(
        "reason", reason
    )


def balance_paddings(
    decls: DataFrame, sites: DataFrame, margin_key: str, extra_padding: Sequence[float]
) -> DataFrame:
    """Expand each padding declaration into four sides, subtracting the theme's element margin from the bottom.

    ``extra_padding`` is added to the top, right, bottom and left, in the margin's unit. An adjusted side must be 0 or
    use that unit. Rejected rows get a ``reason`` instead: 'no_value', 'not_lengths', 'no_margin' or 'other_unit'.
    """
    value_text = format_value(F.col("value_items"))
    paddings = with_theme_values(
        decls.where(ascii_lower(F.col("property")) == "padding"), sites
    ).select(
        "decl_id",
        "site_id",
        F.transform(split_tokens(strip_important(value_text)), length_of).alias(
            "lengths"
        ),
        is_important(value_text).alias("important"),
    )
    margins = sites.select(
        "site_id", length_of(F.col("theme")["size"][margin_key]).alias("margin")
    )

    def adjust_side(side: str, offset: float) -> Column:
        length = F.coalesce(
            *[F.get("lengths", index) for index in _SHORTHAND_INDICES_BY_SIDE[side]]
        )
        if side != "bottom" and not offset:
            return format_length(length["amount"], length["unit"])
        amount = length["amount"] + offset
        unit = F.coalesce("margin.unit", length["unit"], F.lit("em"))
        if side == "bottom":
            amount = F.greatest(amount - F.col("margin.amount"), F.lit(MIN_PADDING))
        return F.when(
            F.coalesce(length["unit"], unit) == unit, format_length(amount, unit)
        )

    sides = F.array(
        *[
            adjust_side(side, offset)
            for side, offset in zip(
                _SHORTHAND_INDICES_BY_SIDE, extra_padding, strict=True
            )
        ]
    )
    reason = (
        F.when(F.size("lengths") == 0, "no_value")
        .when(
            (F.size("lengths") > len(_SHORTHAND_INDICES_BY_SIDE))
            | F.exists("lengths", F.isnull),
            "not_lengths",
        )
        .when(F.isnull("margin"), "no_margin")
        .when(F.exists("sides", F.isnull), "other_unit")
    )
    validated = (
        skew_join(paddings, margins, ["site_id"], "left")
        .withColumn("sides", sides)
        .withColumn("reason", reason)
    )
    side_columns = [
        F.when(F.isnull("reason"), F.col("sides")[index]).alias(side)
        for index, side in enumerate(_SHORTHAND_INDICES_BY_SIDE)
    ]
    return validated.select("decl_id", "site_id", *side_columns, "important", "reason")


def compile_lines(valid_decls: DataFrame, terms: DataFrame) -> DataFrame:
    """Compile resolved declarations into one row per CSS line, with its ``selector``, ``at_rule`` and ``media``."""
    media = F.transform(
        "conditions",
        lambda condition: F.coalesce(condition_media(condition), F.lit(NEVER_MEDIA)),
    )
    variants = expand_variants(valid_decls.withColumn("media", media), terms)
    rule_prefixes = F.posexplode(prefixes_if(F.col("keyframes").isNotNull())).alias(
        "rule_no", "rule_prefix"
    )
    return variants.select("*", rule_prefixes).select(
        "decl_id",
        (F.col("rule_no") * F.col("n_variants") + F.col("variant_no") + 1).alias(
            "line_no"
        ),
        "site_id",
        keyframes_rule(F.col("rule_prefix"), F.col("keyframes")).alias("at_rule"),
        format_declaration(F.col("property"), F.col("value_items")).alias("css"),
        "selector",
        F.coalesce("queries", F.array()).alias("queries"),
        "media",
        "rule_no",
    )


def assemble_stylesheets(lines: DataFrame) -> DataFrame:
    """Return each site's stylesheet as rows (site_id, text), sorted within one partition so they can be streamed out.

    Lines keep their source order. Each animation is emitted in full at its first occurrence, because a second block
    with the same name would override the first.
    """
    animation_keys = ["site_id", "at_rule", "queries"]
    first_occurrences = (
        lines.dropna(subset="at_rule")
        .groupBy(*animation_keys)
        .agg(F.min("decl_id").alias("written_at"))
    )
    blocks = F.concat(
        F.transform("media", lambda media: join_text("@media ", media)),
        F.array_compact(F.array("at_rule", "selector")),
    )
    order = ["written_at", "rule_no", "decl_id", "line_no"]
    positioned_lines = (
        skew_join(lines, first_occurrences, animation_keys, "left")
        .withColumn("written_at", F.coalesce("written_at", "decl_id"))
        .select("site_id", *order, "css", blocks.alias("blocks"))
    )
    stylesheets = Sequences.of(
        positioned_lines,
        ["site_id"],
        order,
        like=lines.withColumn("written_at", F.col("decl_id")),
    ).running(
        blocks_before=latest(F.col("blocks"), inclusive=False),
        blocks_after=next_value(F.col("blocks")),
    )
    rendered = stylesheets.rows.select("site_id", *order, _line_text().alias("text"))
    return (
        stylesheets.shuffled(rendered, ["site_id"])
        .sortWithinPartitions("site_id", *order)
        .drop(*order)
    )


def _line_text() -> Column:
    """Render a CSS line, opening blocks not shared with the previous line and closing those not shared with the next."""

    def indent(level: Column, *parts: Column | str) -> Column:
        return join_text(F.repeat(F.lit("  "), level), *parts)

    def blocks_differ(adjacent_col: str, level: Column) -> Column:
        return ~F.slice("blocks", 1, level + 1).eqNullSafe(
            F.slice(adjacent_col, 1, level + 1)
        )

    opening_lines = F.transform(
        "blocks",
        lambda header, i: F.when(
            blocks_differ("blocks_before", i), indent(i, header, " {")
        ),
    )
    closing_lines = F.transform(
        "blocks", lambda _, i: F.when(blocks_differ("blocks_after", i), indent(i, "}"))
    )
    return F.concat_ws(
        "\n",
        opening_lines,
        indent(F.size("blocks"), F.col("css")),
        F.reverse(closing_lines),
    )


def compile_animations(decls: DataFrame) -> DataFrame:
    """Return one row per animation and vendor prefix, with its ``at_rule`` and rendered ``stops`` in source order."""
    stop_text = join_text(
        F.col("selector"),
        " { ",
        format_declaration(F.col("property"), F.col("value_items")),
        " }",
    )
    stops = F.sort_array(F.collect_list(F.struct("decl_id", stop_text.alias("text"))))[
        "text"
    ]
    animations = (
        decls.where(F.col("keyframes").isNotNull())
        .groupBy("site_id", "keyframes")
        .agg(stops.alias("stops"))
    )
    at_rule = keyframes_rule(F.col("prefix"), F.col("keyframes")).alias("at_rule")
    variants = fan_out(animations, "prefix", VENDOR_PREFIXES, "variant_no")
    return variants.select("site_id", "keyframes", "variant_no", at_rule, "stops")
