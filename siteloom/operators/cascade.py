"""Resolve the CSS cascade to find the winning declarations for each selector and page element."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteloom.functions import dom
from siteloom.functions.collections import literal_array, evaluate_once
from siteloom.functions.css import is_important, format_value, strip_important
from siteloom.functions.ranges import TYPICAL_WIDTHS, in_intervals
from siteloom.functions.selectors import (
    CHILD,
    DESCENDANT,
    LATER_SIBLING,
    NEXT_SIBLING,
    is_key_only_step,
    extract_required_features,
    matches_step,
    split_selector_list,
    get_unsupported_reason,
    parse_selector_steps,
    specificity,
)
from siteloom.functions.text import ascii_lower, join_text, split_tokens, trim_space
from siteloom.operators.joins import skew_join
from siteloom.operators.markup import ALL_ATTRIBUTES, parse_pages
from siteloom.operators.style_sharing import STYLE_KEY, deduplicate_styles
from siteloom.operators.styles import condition_intervals, with_conditions
from siteloom.session import run_concurrently
from siteloom.sources.scratch import materialize, materialize_and_count

# Standard CSS properties that are inherited by default.
INHERITED_PROPERTIES = (
    "color cursor direction font font-family font-size font-style font-variant font-weight letter-spacing "
    "line-height list-style list-style-type text-align text-indent text-transform visibility white-space word-spacing"
).split()
# Pages with at most this many keys are prefiltered to avoid shuffling most elements. The rest rely on the join.
_MAX_INLINE_KEYS = 200


def resolve_cascade(
    decls: DataFrame, breakpoints: DataFrame, widths: Sequence[int] = TYPICAL_WIDTHS
) -> DataFrame:
    """Return the last applicable declaration and the number it overrides per site, selector, property and width."""
    conditional = with_conditions(decls.where(F.col("keyframes").isNull()), breakpoints)

    def resolve_at_width(width: int) -> Column:
        applies = F.array_contains("widths", width)
        last_decl_id = F.max(F.when(applies, F.col("decl_id")))
        n_overridden = F.count_if(applies) - 1
        return F.struct(
            F.lit(width).alias("width"),
            last_decl_id.alias("decl_id"),
            n_overridden.alias("n_overridden"),
        )

    # Explode widths after aggregating, so each selector and property is shuffled once instead of once per width.
    return (
        conditional.withColumn("widths", _applicable_widths(widths, raw=False))
        .groupBy("site_id", "selector", "property")
        .agg(F.inline(F.array(*map(resolve_at_width, widths))))
        .where(F.col("n_overridden") >= 0)
    )


def build_style_candidates(decls: DataFrame) -> DataFrame:
    """Explode the output of ``styles.resolve_declarations`` to one row per selector, excluding keyframes.

    ``reason`` is null for matchable candidates. Otherwise it is the declaration's own reason, 'condition_beyond_width'
    for media conditions that cannot be evaluated from width alone, or the result of ``get_unsupported_reason``.
    """
    media_reason = F.when(
        condition_intervals(F.col("conditions"), raw=True).isNull(),
        "condition_beyond_width",
    )
    exploded = decls.where(F.isnull("keyframes")).withColumn(
        "selector", F.explode(split_selector_list(F.col("selector")))
    )
    return exploded.withColumn(
        "reason",
        F.coalesce("reason", media_reason, get_unsupported_reason(F.col("selector"))),
    )


def compute_styles(
    pages: DataFrame, candidates: DataFrame, widths: Sequence[int] = TYPICAL_WIDTHS
) -> DataFrame:
    """Compute the effective ``value`` per page element, width and property from ``build_style_candidates`` output.

    Precedence is '!important', then specificity, then source order. An element takes its parent's value, flagged
    ``inherited``, if it declares 'inherit' or if an inherited property is 'unset' or undeclared. Properties left at
    their initial value produce no row. Other values are returned as declared. ``ord`` numbers the descendants of body
    as in ``content.element_tree``; body itself is -1 and html is -2.
    """
    matchable, n_attr_selectors = materialize_and_count(
        _filter_matchable_candidates(candidates, widths),
        F.col("selector").contains("["),
    )
    documents, selectors = run_concurrently(
        pages.sparkSession,
        lambda: materialize(
            _parse_documents(pages, with_attributes=n_attr_selectors > 0)
        ),
        lambda: materialize(
            _key_by_rarest_feature(matchable.select("site_id", "selector").distinct())
        ),
    )
    lineages, elements = deduplicate_styles(_match_selectors(documents, selectors))
    matched_selectors = lineages.select("site_id", "selector").distinct()
    specificities = matched_selectors.withColumn(
        "specificity", specificity(F.col("selector"))
    )
    rules = materialize(
        _resolve_selector_rules(
            skew_join(matchable, specificities, ["site_id", "selector"]), widths
        )
    )
    inheritable = (
        rules.where(_is_inherited() | F.col("says_inherit"))
        .select("site_id", "property")
        .distinct()
    )
    flagged = skew_join(
        rules,
        inheritable.withColumn("inheritable", F.lit(True)),
        ["site_id", "property"],
        "left",
    )
    # Declarations are already resolved per selector, so repeated selectors do not fan out this join.
    matched_rules = skew_join(lineages, flagged, ["site_id", "selector"]).where(
        (F.col("level") == 0) | F.col("inheritable")
    )
    # Use a fixed partition count because the input size greatly understates the size of the output.
    n_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = _resolve_effective_values(
        matched_rules.repartition(n_partitions, *STYLE_KEY), widths
    )
    return (
        elements.repartition(n_partitions, *STYLE_KEY)
        .join(values.hint("merge"), STYLE_KEY)
        .select(
            "file_id",
            F.explode("ords").alias("ord"),
            "width",
            "property",
            "value",
            "decl_id",
            "inherited",
        )
    )


def _width_column_name(width: int) -> str:
    return f"at_{width}"


def _is_inherited() -> Column:
    return F.col("property").isin(INHERITED_PROPERTIES) | F.col("property").startswith(
        "--"
    )


def _resolve_effective_values(
    matched_rules: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the winning declaration at the nearest level for each style, property and width.

    An ancestor's declaration applies only if the inheritance chain down to the element is unbroken.
    """
    nearest_decls = [
        F.min(
            F.when(
                ~F.col(_width_column_name(width))["inherits"],
                F.struct("level", f"{_width_column_name(width)}.*"),
            )
        ).alias(_width_column_name(width))
        for width in widths
    ]
    inherit_flags = F.array(
        *[F.col(_width_column_name(width))["inherits"] for width in widths]
    )
    inheriting_level = F.when(
        F.array_contains(inherit_flags, True),
        F.struct("level", inherit_flags.alias("at")),
    )

    def resolve_inheritance(source: Column, width_index: int) -> Column:
        n_inheriting = F.size(
            F.filter(
                "heirs", lambda x: x["at"][width_index] & (x["level"] < source["level"])
            )
        )
        return F.when(
            (source["level"] == 0)
            | _is_inherited()
            | (n_inheriting == source["level"]),
            source,
        )

    stack_args = [
        arg
        for i, px in enumerate(widths)
        for arg in (F.lit(px), resolve_inheritance(F.col(_width_column_name(px)), i))
    ]
    return (
        matched_rules.groupBy(*STYLE_KEY, "property", "level")
        .agg(
            *[
                F.max(_width_column_name(width)).alias(_width_column_name(width))
                for width in widths
            ]
        )
        .groupBy(*STYLE_KEY, "property")
        .agg(*nearest_decls, F.collect_list(inheriting_level).alias("heirs"))
        .select(
            *STYLE_KEY,
            "property",
            F.stack(F.lit(len(widths)), *stack_args).alias("width", "winner"),
        )
        .withColumn("inherited", F.col("winner.level") > 0)
        .select(
            *STYLE_KEY,
            "width",
            "property",
            "winner.value",
            "winner.decl_id",
            "inherited",
        )
        .where(F.col("value").isNotNull())
    )


def _applicable_widths(widths: Sequence[int], raw: bool) -> Column:
    """Return the subset of ``widths`` that satisfy a declaration's conditions."""
    intervals = condition_intervals(F.col("conditions"), raw)
    return evaluate_once(
        intervals,
        lambda ranges: F.filter(literal_array(widths), partial(in_intervals, ranges)),
    )


def _filter_matchable_candidates(
    candidates: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the matchable candidates with their declared value (``written``) and applicable ``widths``."""
    active_widths = F.when(F.size("conditions") == 0, literal_array(widths)).otherwise(
        _applicable_widths(widths, raw=True)
    )
    declared_value = format_value(F.col("value_items"))
    return candidates.where(F.col("reason").isNull()).select(
        "site_id",
        "selector",
        "property",
        "decl_id",
        declared_value.alias("written"),
        active_widths.alias("widths"),
    )


def _resolve_selector_rules(candidates: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the winning candidate per site, selector and property at each width. CSS-wide keywords get null values."""
    declared_value = F.col("written")
    keyword = F.col("keyword")
    name = F.col("property")
    candidate = F.struct(
        is_important(declared_value).alias("important"),
        "specificity",
        "decl_id",
        (
            (keyword == "inherit") | (keyword.isin("unset", "revert") & _is_inherited())
        ).alias("inherits"),
        F.when(
            ~keyword.isin("inherit", "initial", "unset", "revert"),
            strip_important(declared_value),
        ).alias("value"),
    )
    normalized = (
        candidates.withColumn(
            "property", F.when(name.startswith("--"), name).otherwise(ascii_lower(name))
        )
        .withColumn("keyword", ascii_lower(trim_space(strip_important(declared_value))))
        .withColumn("claim", candidate)
    )
    winner_aggs = [
        F.max(F.when(F.array_contains("widths", px), F.col("claim"))).alias(
            _width_column_name(px)
        )
        for px in widths
    ]
    declares_inherit = F.bool_or("claim.inherits").alias("says_inherit")
    return normalized.groupBy("site_id", "selector", "property").agg(
        *winner_aggs, declares_inherit
    )


def _parse_documents(pages: DataFrame, with_attributes: bool) -> DataFrame:
    """Parse each page into ``nodes``: html, body and body's descendants, with their tree positions and features.

    The attribute map is the largest part of a node, so it is left null unless a selector needs it.
    """
    attribute_names = (
        ["id", "class", ALL_ATTRIBUTES] if with_attributes else ["id", "class"]
    )
    null_map = F.lit(None).cast("map<string, string>")

    def extract_features(element: Column) -> Column:
        is_first = element["sibling_no"] == 0
        is_last = dom.parent(element)["last"] == element["last"]
        only_child = ["*", ":first-child", ":last-child", ":only-child"]
        structural = (
            F.when(element["parent"].isNull(), literal_array([*only_child, ":root"]))
            .when(
                is_last,
                F.when(is_first, literal_array(only_child)).otherwise(
                    literal_array(["*", ":last-child"])
                ),
            )
            .when(is_first, literal_array(["*", ":first-child"]))
            .otherwise(literal_array(["*"]))
        )
        tag = element["tag"]
        id_attr = element["id"]
        class_attr = element["class"]
        tag_and_id = F.when(id_attr.isNull(), F.array(tag)).otherwise(
            F.array(tag, join_text("#", id_attr))
        )
        classes = F.transform(
            F.array_distinct(split_tokens(class_attr)),
            lambda name: join_text(".", name),
        )
        return F.when(class_attr.isNull(), F.concat(structural, tag_and_id)).otherwise(
            F.concat(structural, tag_and_id, classes)
        )

    def build_nodes(body_index: Column) -> Column:
        def to_ordinal(index: Column) -> Column:
            return F.when(index == 0, -2).otherwise(index - body_index - 1)

        return F.transform(
            dom.select_all(
                lambda element: (element["index"] == 0)
                | (element["index"] >= body_index)
            ),
            lambda element: F.struct(
                to_ordinal(element["index"]).alias("ord"),
                to_ordinal(element["parent"]).alias("parent_ord"),
                to_ordinal(element["last"]).alias("last_ord"),
                element["depth"].alias("depth"),
                element["sibling_no"].alias("sibling_no"),
                extract_features(element).alias("features"),
                (element[ALL_ATTRIBUTES] if with_attributes else null_map).alias(
                    "attributes"
                ),
            ),
        )

    nodes = evaluate_once(dom.select_first(dom.is_tag("body"))["index"], build_nodes)
    return parse_pages(pages, attributes=attribute_names).select(
        "file_id", "site_id", nodes.alias("nodes")
    )


def _match_selectors(documents: DataFrame, selectors: DataFrame) -> DataFrame:
    """Return the elements each selector matches within its site, given the output of ``_key_by_rarest_feature``."""
    page_features = F.explode(F.array_distinct(F.flatten("nodes.features"))).alias(
        "feature"
    )
    page_selectors = skew_join(
        documents.select("file_id", "site_id", page_features),
        selectors,
        ["site_id", "feature"],
    )
    exploded = page_selectors.select(
        "*", F.posexplode("steps").alias("step_no", "step")
    )
    steps = materialize(
        exploded.select(
            "file_id",
            "site_id",
            "selector",
            F.col("steps.combinator").alias("combinators"),
            "step_no",
            "step.key",
            F.when(~is_key_only_step(F.col("step")), F.col("step")).alias("step"),
        )
    )
    elements = _index_elements_by_feature(documents, steps)
    output_cols = ["file_id", "site_id", "selector", "ord", "last_ord", "depth"]
    is_match = matches_step(
        F.col("step"), F.col("features"), F.col("attributes"), F.col("sibling_no")
    )
    # Force a sort-merge join: size estimates ignore the explode, so the planner could mistake either side for small.
    matches = (
        steps.join(elements.hint("merge"), ["file_id", "key"])
        .where(F.isnull("step") | is_match)
        .select(*output_cols, "parent_ord", "combinators", "step_no")
    )
    # Drop completed selectors on each iteration, so only matches for selectors with remaining steps are sorted.
    results, n_steps = [], F.size("combinators")
    for step_no in count(1):
        matches, n_pending = materialize_and_count(matches, n_steps > step_no)
        results.append(matches.where(n_steps == step_no).select(*output_cols))
        if not n_pending:
            break
        matches = _apply_combinator(matches.where(n_steps > step_no), step_no).where(
            F.col("step_no") >= step_no
        )
    return reduce(DataFrame.unionByName, results)


def _index_elements_by_feature(documents: DataFrame, steps: DataFrame) -> DataFrame:
    """Return one row per element and feature (``key``) that the page's selector steps may join on."""
    page_keys = steps.groupBy("file_id").agg(F.collect_set("key").alias("keys"))
    return (
        documents.join(page_keys, "file_id")
        .select("file_id", "keys", F.inline("nodes"))
        .withColumn("key", F.explode("features"))
        .where(
            (F.size("keys") > _MAX_INLINE_KEYS) | F.array_contains("keys", F.col("key"))
        )
        .drop("keys")
    )


def _key_by_rarest_feature(selectors: DataFrame) -> DataFrame:
    """Return each selector's ``steps`` and its required ``feature`` that is least common among the site's selectors.

    The feature acts as a blocking key: a selector is evaluated only on pages that have it. This avoids, for example,
    joining every selector that ends in 'a' to every anchor on the site.
    """
    required_features = selectors.withColumn(
        "feature", F.explode(extract_required_features(F.col("selector")))
    )
    feature_counts = required_features.groupBy("site_id", "feature").agg(
        F.count("*").alias("n_selectors")
    )
    return (
        skew_join(required_features, feature_counts, ["site_id", "feature"])
        .groupBy("site_id", "selector")
        .agg(F.min(F.struct("n_selectors", "feature"))["feature"].alias("feature"))
        .withColumn("steps", parse_selector_steps(F.col("selector")))
    )


def _apply_combinator(matches: DataFrame, step_no: int) -> DataFrame:
    """Filter a step's matches to those that satisfy its combinator with a match from the previous step.

    Each previous match covers an interval in document order, limited to one sibling group unless the combinator is
    'descendant'. A running maximum of the interval ends determines whether a match is covered, avoiding a self-join.
    """
    combinator = F.get("combinators", step_no)
    is_prev_step = F.col("step_no") == step_no - 1
    is_parent = is_prev_step & (combinator == CHILD)
    sibling_group = F.when(is_parent, F.col("ord")).when(
        combinator != DESCENDANT, F.col("parent_ord")
    )
    interval_end = F.when(combinator == LATER_SIBLING, 2**31 - 1).otherwise(
        F.col("last_ord") + (combinator == NEXT_SIBLING).cast("int")
    )
    window = Window.partitionBy("file_id", "selector", sibling_group).orderBy("ord")
    max_end = F.max(F.when(is_prev_step, interval_end)).over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    coverage = matches.withColumn("covered_to", max_end)
    return coverage.where(
        (F.col("step_no") != step_no) | (F.col("ord") <= F.col("covered_to"))
    ).drop("covered_to")
