"""Explode rows into one row per variant, such as vendor prefixes or grid columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions.collections import literal_array
from siteloom.functions.css import VENDOR_PREFIXES
from siteloom.operators.joins import skew_join

# Prefix term lists up to this size are inlined in the query plan; longer lists are joined.
MAX_INLINE_TERMS = 500


def fan_out(
    df: DataFrame, variant_col: str, variants: Sequence, index_col: str | None = None
) -> DataFrame:
    """Explode ``variants`` into ``variant_col``, with an optional zero-based ``index_col``. Does not shuffle."""
    if index_col is None:
        return df.withColumn(variant_col, F.explode(literal_array(variants)))
    return df.select(
        "*", F.posexplode(literal_array(variants)).alias(index_col, variant_col)
    )


def prefixes_if(condition: Column) -> Column:
    """Return an array of all vendor prefixes if ``condition`` is true, otherwise only the empty prefix."""
    return F.when(condition, literal_array(VENDOR_PREFIXES)).otherwise(
        literal_array([""])
    )


def expand_variants(
    decls: DataFrame, terms: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS
) -> DataFrame:
    """Expand each ``vendored`` declaration to one row per vendor prefix if its property or a value item needs one.

    A property needs a prefix if it equals a 'property' term, an item if it starts with a 'value' term. Adds
    ``variant_no``, ``prefix`` and ``n_variants``, and prepends the prefix to ``property`` and ``value_items`` where
    needed. All other declarations pass through as a single unchanged row.
    """
    term_rows = terms.select("term", "applies_to").head(max_inline_terms + 1)
    marked = (
        _mark_inline(decls, term_rows)
        if len(term_rows) <= max_inline_terms
        else _mark_by_join(decls, terms)
    )
    prefixes = prefixes_if(
        F.col("vendored") & (F.col("_property_hit") | (F.size("_item_hits") > 0))
    )

    def add_prefix(token: Column, is_match: Column) -> Column:
        return F.when(is_match, F.concat("prefix", token)).otherwise(token)

    variants = marked.select(
        "*",
        F.size(prefixes).alias("n_variants"),
        F.posexplode(prefixes).alias("variant_no", "prefix"),
    )
    prefixed_cols = {
        "property": add_prefix(F.col("property"), F.col("_property_hit")),
        "value_items": F.transform(
            "value_items",
            lambda item: add_prefix(item, F.array_contains("_item_hits", item)),
        ),
    }
    return variants.withColumns(prefixed_cols).drop("_property_hit", "_item_hits")


def _mark_inline(decls: DataFrame, terms: Sequence[tuple[str, str]]) -> DataFrame:
    property_terms, value_terms = (
        literal_array(term for term, applies_to in terms if applies_to == kind).cast(
            "array<string>"
        )
        for kind in ("property", "value")
    )
    matched_items = F.filter(
        "value_items",
        lambda item: F.exists(value_terms, lambda term: item.startswith(term)),
    )
    is_property_match = F.array_contains(property_terms, F.col("property"))
    return decls.withColumns(
        {"_property_hit": is_property_match, "_item_hits": matched_items}
    )


def _mark_by_join(decls: DataFrame, terms: DataFrame) -> DataFrame:
    property_terms = terms.where(F.col("applies_to") == "property").select(
        F.col("term").alias("property"), F.lit(True).alias("_property_hit")
    )
    value_terms = terms.where(F.col("applies_to") == "value")
    max_term_length = value_terms.agg(F.zeroifnull(F.max(F.length("term")))).first()[0]
    lengths = F.sequence(F.lit(0), F.least(F.length("item"), F.lit(max_term_length)))
    candidate_terms = decls.select(
        "decl_id", F.explode("value_items").alias("item")
    ).withColumn(
        "term", F.explode(F.transform(lengths, lambda length: F.left("item", length)))
    )
    matched_items = (
        skew_join(candidate_terms, value_terms, ["term"], "left_semi")
        .groupBy("decl_id")
        .agg(F.collect_set("item").alias("_item_hits"))
    )
    return skew_join(decls, property_terms.distinct(), ["property"], "left").join(
        matched_items, "decl_id", "left"
    )
