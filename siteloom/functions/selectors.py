"""Parse CSS selectors into arrays of steps that can be matched with equi-joins.

An element is described by features: '*', its tag, '#id', '.class', ':root', ':first-child', ':last-child' and
':only-child'. Each step uses one feature as its join key, filters the matches with predicates, and is linked to the
previous step by a combinator. Predicates cover attribute values, ':nth-child()' and ':not()'. Any other syntax is
reported by ``get_unsupported_reason``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteloom.functions.text import (
    ascii_lower,
    join_text,
    empty_to_null,
    split_tokens,
    trim_space,
)

DESCENDANT = ""
CHILD = ">"
NEXT_SIBLING = "+"
LATER_SIBLING = "~"

_NAME = r"[A-Za-z_\x{A0}-\x{10FFFF}-][\w\x{A0}-\x{10FFFF}-]*+"
_STRING = r""""[^"\\]*+"|'[^'\\]*+'"""
_FEATURE = rf"\*|[.#]?{_NAME}|:(?:root|first-child|last-child|only-child)(?![\w-])"
_ATTRIBUTE = rf"\[\s*({_NAME})\s*(?:([~|^$*]?=)\s*({_NAME}|{_STRING})\s*)?\]"
_NTH_CHILD = (
    r":nth-child\(\s*(?:odd|even|[+-]?\d{0,9}n(?:\s*[+-]\s*\d{1,9})?|[+-]?\d{1,9})\s*\)"
)
_SIMPLE = f"(?i:{_FEATURE}|{_ATTRIBUTE}|{_NTH_CHILD})"
_NEGATION = rf"(?i::not)\(\s*{_SIMPLE}++(?:\s*,\s*{_SIMPLE}++)*+\s*\)"
_PART = f"(?:{_NEGATION}|{_SIMPLE})"
_STEP = rf"[>+~]?\s*+{_PART}++"
_LIST_ITEM = rf"(?:{_STRING}|\((?:{_STRING}|\([^()]*\)|[^)])*+\)|[^,])++"
# Pseudo-elements and dynamic pseudo-classes, per the CSS standards.
_PSEUDO_ELEMENT = r"(?i)::|:(?:before|after|first-line|first-letter)\b"
_DYNAMIC_PSEUDO_CLASS = r"(?i):(?:hover|active|focus|link|visited|target|checked|valid|invalid|placeholder-shown)\b"


def split_selector_list(text: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed selectors. An empty list yields the single selector ''."""
    items = F.regexp_extract_all(join_text(text, " "), F.lit(_LIST_ITEM), 0)
    return F.array_distinct(F.transform(items, trim_space))


def get_unsupported_reason(selector: Column) -> Column:
    """Return the reason a selector cannot be matched against static markup, or null if it is supported."""
    return (
        F.when(selector.rlike(rf"^{_PART}++(?:\s*+{_STEP})*+\z"), None)
        .when(selector.rlike(_PSEUDO_ELEMENT), "generated_content")
        .when(selector.rlike(_DYNAMIC_PSEUDO_CLASS), "depends_on_visitor")
        .otherwise("unsupported_selector")
    )


def extract_required_features(selector: Column) -> Column:
    """Extract the features required by a selector or by one of its steps."""
    return F.transform(_parts(selector), _parse_feature)


def parse_selector_steps(selector: Column) -> Column:
    """Parse a selector into (combinator, key, tests, excluded) steps, from left to right.

    ``key`` is the step's most specific feature. ``excluded`` holds one array of predicates per ':not()' argument.
    """

    def parse_step(text: Column) -> Column:
        weighted_features = F.transform(
            extract_required_features(text),
            lambda feature: F.struct(
                _specificity_weight(feature), feature.alias("need")
            ),
        )
        predicates = F.transform(
            F.filter(_parts(text), lambda part: ~_is_negation(part)), _parse_predicate
        )
        negation_args = F.flatten(
            F.transform(F.filter(_parts(text), _is_negation), _parse_negation_arguments)
        )
        return F.struct(
            F.regexp_extract(text, "^[>+~]", 0).alias("combinator"),
            F.array_max(weighted_features)["need"].alias("key"),
            predicates.alias("tests"),
            F.transform(
                negation_args, lambda parts: F.transform(parts, _parse_predicate)
            ).alias("excluded"),
        )

    return F.transform(F.regexp_extract_all(selector, F.lit(_STEP), 0), parse_step)


def is_key_only_step(step: Column) -> Column:
    """Check whether matching the join key alone is enough to match the step."""

    def is_key_predicate(predicate: Column) -> Column:
        return (
            predicate["attribute"].isNull()
            & predicate["first"].isNull()
            & (predicate["feature"] == step["key"])
        )

    return F.forall(step["tests"], is_key_predicate) & (F.size(step["excluded"]) == 0)


def matches_step(
    step: Column, features: Column, attributes: Column, sibling_index: Column
) -> Column:
    """Check whether an element matches all of a step's predicates and none of its ':not()' arguments."""

    def matches(predicate: Column) -> Column:
        distance = sibling_index + 1 - predicate["first"]
        is_nth = (distance == 0) | (
            (distance * predicate["every"] > 0)
            & (F.try_mod(distance, predicate["every"]) == 0)
        )
        return (
            F.when(
                predicate["attribute"].isNotNull(),
                _matches_attribute_value(attributes[predicate["attribute"]], predicate),
            )
            .when(predicate["first"].isNotNull(), is_nth)
            .otherwise(F.array_contains(features, predicate["feature"]))
        )

    return F.forall(step["tests"], matches) & ~F.exists(
        step["excluded"], lambda predicates: F.forall(predicates, matches)
    )


def specificity(selector: Column) -> Column:
    """Compute a specificity score that ranks by IDs, then classes, attributes and pseudo-classes, then tag names."""

    def sum_weights(weights: Column) -> Column:
        return F.aggregate(
            weights, F.lit(0).cast("bigint"), lambda acc, weight: acc + weight
        )

    def get_part_weight(part: Column) -> Column:
        max_arg_weight = F.array_max(
            F.transform(
                _parse_negation_arguments(part),
                lambda parts: sum_weights(F.transform(parts, _specificity_weight)),
            )
        )
        return F.when(_is_negation(part), max_arg_weight).otherwise(
            _specificity_weight(part)
        )

    return sum_weights(F.transform(_parts(selector), get_part_weight))


def _parts(selector: Column) -> Column:
    return F.regexp_extract_all(selector, F.lit(_PART), 0)


def _is_negation(part: Column) -> Column:
    return part.rlike("(?i)^:not")


def _parse_negation_arguments(negation: Column) -> Column:
    """Split each argument of a ':not()' into its simple selectors."""
    return F.transform(
        F.regexp_extract_all(
            F.substr(negation, F.lit(len(":not("))), F.lit(f"{_SIMPLE}++"), 0
        ),
        _parts,
    )


def _parse_feature(part: Column) -> Column:
    return (
        F.when(part.rlike("^[.#]"), part)
        .when(part.rlike(r"[\[(]"), "*")
        .otherwise(ascii_lower(part))
    )


def _parse_predicate(part: Column) -> Column:
    """Parse a simple selector into a feature, attribute or ':nth-child()' (``every`` * n + ``first``) predicate."""
    name, operator, value = (
        F.regexp_extract(part, _ATTRIBUTE, group) for group in (1, 2, 3)
    )
    nth_arg = empty_to_null(
        F.regexp_extract(
            F.regexp_replace(ascii_lower(part), r"\s", ""), r"^:nth-child\((.*)\)", 1
        )
    )
    formula = (
        F.when(nth_arg == "odd", "2n+1")
        .when(nth_arg == "even", "2n")
        .otherwise(F.regexp_replace(nth_arg, r"(?<!\d)n", "1n"))
    )
    stride, offset = (
        F.when(
            nth_arg.isNotNull(),
            F.zeroifnull(F.regexp_extract(formula, pattern, 1).try_cast("bigint")),
        )
        for pattern in (r"(-?\d+)n", r"(-?\d+)\z")
    )
    return F.struct(
        _parse_feature(part).alias("feature"),
        empty_to_null(ascii_lower(name)).alias("attribute"),
        operator.alias("operator"),
        F.regexp_replace(value, r"""^["']|["']\z""", "").alias("value"),
        stride.alias("every"),
        offset.alias("first"),
    )


def _matches_attribute_value(actual: Column, predicate: Column) -> Column:
    operator = predicate["operator"]
    expected = predicate["value"]
    return actual.isNotNull() & (
        F.when(operator == "", True)
        .when(operator == "=", actual == expected)
        .when(
            operator == "|=",
            join_text(actual, "-").startswith(join_text(expected, "-")),
        )
        .when(expected == "", False)
        .when(operator == "~=", F.array_contains(split_tokens(actual), expected))
        .when(operator == "^=", actual.startswith(expected))
        .when(operator == "$=", actual.endswith(expected))
        .otherwise(actual.contains(expected))
    )


def _specificity_weight(part: Column) -> Column:
    prefix = F.left(part, F.lit(1))
    return (
        F.when(prefix == "#", 2**40)
        .when(prefix.isin(".", ":", "["), 2**20)
        .when(prefix == "*", 0)
        .otherwise(1)
    )
