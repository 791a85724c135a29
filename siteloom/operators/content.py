"""Extract structured content from pages: metadata, outline, elements, galleries, cards and forms.

Each function takes a DataFrame with a ``content`` column, preserves its other columns, and requires no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions import dom
from siteloom.functions.collections import (
    find_first,
    running_last_match_index,
    literal_array,
    evaluate_once,
)
from siteloom.functions.forms import mirror_name
from siteloom.functions.markup import may_have_class, may_have_tag
from siteloom.functions.text import (
    ascii_lower,
    normalize_whitespace,
    join_text,
    empty_to_null,
    split_tokens,
)
from siteloom.functions.urls import opens_in_viewer
from siteloom.operators.markup import (
    explode_records,
    page_columns,
    parse_pages,
    scan_tags,
)
from siteloom.operators.nesting import HEADINGS

META_NAMES = ("description", "keywords", "viewport")

# CSS classes defined by the theme.
GALLERY_CLASS = "gallery"
IMAGE_CLASS = "image"
CARD_CLASS = "book-item"
SCROLL_CLASS = "scrolly"


def extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Return one row per page with ``title``, ``lang``, ``charset`` and the named meta tags (null if missing)."""
    scanned = scan_tags(
        pages,
        ["html", "title", "meta"],
        ["lang", "charset", "name", "content"],
        texts=True,
    )
    html_tags = dom.select_all(dom.is_tag("html"))
    meta_tags = dom.select_all(dom.is_tag("meta"))

    def get_meta_content(name: str) -> Column:
        return find_first(meta_tags, lambda meta: ascii_lower(meta["name"]) == name)[
            "content"
        ].alias(name)

    return scanned.select(
        *page_columns(scanned),
        normalize_whitespace(dom.select_first(dom.is_tag("title"))["text"]).alias(
            "title"
        ),
        F.get(F.array_compact(html_tags["lang"]), 0).alias("lang"),
        F.get(F.array_compact(meta_tags["charset"]), 0).alias("charset"),
        *map(get_meta_content, META_NAMES),
    )


def page_outline(pages: DataFrame) -> DataFrame:
    """Return one row per heading with its ``level``, parent heading (``parent_ord``), text and section ``body``."""

    def find_parent_indices(level: Column) -> Column:
        return running_last_match_index(
            F.col("elements.tag"), lambda tag: tag < join_text("h", level)
        )

    def build_sections(parents_by_level: Column) -> Column:
        def build_section(heading: Column, index: Column) -> Column:
            level = F.right(heading["tag"], F.lit(1)).cast("int")
            body_end = F.coalesce(
                dom.element_at(index + 1)["text_from"], F.size("texts")
            )
            return F.struct(
                level.alias("level"),
                parents_by_level[level - 1][index].alias("parent_ord"),
                normalize_whitespace(dom.text_of(heading)).alias("heading"),
                normalize_whitespace(
                    dom.text_between(heading["text_to"], body_end)
                ).alias("body"),
            )

        return F.transform("elements", build_section)

    outline = evaluate_once(
        F.transform(literal_array(range(1, len(HEADINGS) + 1)), find_parent_indices),
        build_sections,
    )
    return explode_records(parse_pages(pages, HEADINGS, text_within="html"), outline)


def element_tree(pages: DataFrame) -> DataFrame:
    """Return one row per descendant of body, with its parent, depth, sibling position, id and classes."""

    def build_element_records(body: Column) -> Column:
        return F.transform(
            dom.descendants(body),
            lambda element: F.struct(
                element["tag"].alias("tag"),
                F.when(
                    element["parent"] > body["index"],
                    element["parent"] - body["index"] - 1,
                ).alias("parent_ord"),
                (element["depth"] - body["depth"] - 1).alias("depth"),
                element["sibling_no"].alias("sibling_no"),
                element["id"].alias("element_id"),
                split_tokens(element["class"]).alias("classes"),
            ),
        )

    parsed = parse_pages(pages, attributes=["id", "class"])
    return explode_records(
        parsed,
        evaluate_once(dom.select_first(dom.is_tag("body")), build_element_records),
    )


def media_links(pages: DataFrame) -> DataFrame:
    """Return the gallery links that open in the image viewer. ``ord`` is the position among all gallery links."""

    def build_links(gallery_indices: Column) -> Column:
        def build_link(anchor: Column, gallery: Column) -> Column:
            gallery_no = (F.array_position(gallery_indices, gallery["index"]) - 1).cast(
                "int"
            )
            return F.struct(
                gallery_no.alias("gallery_no"), anchor["href"].alias("href")
            )

        return dom.map_with_container(
            dom.is_tag("a"),
            lambda element: F.array_contains(gallery_indices, element["index"]),
            build_link,
        )

    parsed = parse_pages(
        pages.where(may_have_class(F.col("content"), GALLERY_CLASS)),
        attributes=["class", "href"],
    )
    return (
        explode_records(
            parsed,
            evaluate_once(
                dom.select_all(dom.has_class(GALLERY_CLASS))["index"], build_links
            ),
        )
        .where(opens_in_viewer(F.col("href")))
        .withColumn("extension", F.right("href", F.lit(3)))
    )


def extract_image_refs(pages: DataFrame) -> DataFrame:
    """Return the images that fall back to their container's ``background`` in browsers without object-fit."""

    def is_gallery_tile(element: Column) -> Column:
        return (element["tag"] == "a") & dom.has_class(GALLERY_CLASS)(
            dom.parent(element)
        )

    def find_child_image(element: Column) -> Column:
        return find_first(
            dom.descendants(element),
            lambda node: (node["tag"] == "img") & (node["parent"] == element["index"]),
        )

    def needs_fallback(element: Column) -> Column:
        is_positioned = element["data-position"].isNotNull() & dom.has_class(
            IMAGE_CLASS
        )(element)
        return (is_gallery_tile(element) | is_positioned) & find_child_image(
            element
        ).isNotNull()

    def build_image_ref(container: Column) -> Column:
        return F.struct(
            F.when(is_gallery_tile(container), "gallery")
            .otherwise("image")
            .alias("kind"),
            find_child_image(container)["src"].alias("src"),
            F.when(is_gallery_tile(container), "center")
            .otherwise(container["data-position"])
            .alias("position"),
        )

    candidate_pages = pages.where(may_have_tag(F.col("content"), "img"))
    parsed = parse_pages(candidate_pages, attributes=["class", "data-position", "src"])
    images = explode_records(
        parsed, F.transform(dom.select_all(needs_fallback), build_image_ref)
    )
    return images.withColumn("background", join_text('url("', F.col("src"), '")'))


def extract_scroll_links(pages: DataFrame) -> DataFrame:
    """Return each smooth-scroll link with the tag of its first matching in-page target and the scroll direction."""

    def build_links(element_fragments: Column) -> Column:
        def build_link(anchor: Column) -> Column:
            target = dom.element_at(
                F.array_position(element_fragments, anchor["href"]).cast("int") - 1
            )
            direction = F.when(target["index"] > anchor["index"], "down").when(
                target.isNotNull(), "up"
            )
            return F.struct(
                anchor["href"].alias("href"),
                target["tag"].alias("target_tag"),
                direction.alias("direction"),
            )

        anchors = dom.select_all(
            lambda element: (element["tag"] == "a")
            & dom.has_class(SCROLL_CLASS)(element)
        )
        return F.transform(anchors, build_link)

    candidate_pages = pages.where(may_have_class(F.col("content"), SCROLL_CLASS))
    fragments = F.transform(
        "elements", lambda element: join_text("#", empty_to_null(element["id"]))
    )
    return explode_records(
        parse_pages(candidate_pages, attributes=["id", "class", "href"]),
        evaluate_once(fragments, build_links),
    )


def extract_catalog_cards(pages: DataFrame) -> DataFrame:
    """Return one row per card on a list page, with its first link, ``title`` (h3) and ``summary`` (p)."""

    def build_card_record(card: Column) -> Column:
        anchor, title, summary = (
            find_first(dom.descendants(card), dom.is_tag(tag))
            for tag in ("a", "h3", "p")
        )
        return F.struct(
            anchor["href"].alias("href"),
            normalize_whitespace(dom.text_of(title)).alias("title"),
            normalize_whitespace(dom.text_of(summary)).alias("summary"),
        )

    cards = dom.select_all(
        lambda element: (element["tag"] == "li") & dom.has_class(CARD_CLASS)(element)
    )
    candidate_pages = pages.where(may_have_class(F.col("content"), CARD_CLASS))
    parsed = parse_pages(
        candidate_pages, {"li", "a", "h3", "p"}, ["class", "href"], text_within="li"
    )
    return explode_records(parsed, F.transform(cards, build_card_record))


def form_controls(pages: DataFrame) -> DataFrame:
    """Return one row per form control. ``mirror_name`` names the field that displays a password's placeholder."""

    def build_control_record(control: Column) -> Column:
        input_type = F.coalesce(
            ascii_lower(empty_to_null(control["type"])), F.lit("text")
        )
        return F.struct(
            F.when(control["tag"] == "input", input_type)
            .otherwise(control["tag"])
            .alias("field_type"),
            control["name"].alias("field_name"),
            control["placeholder"].alias("placeholder"),
        )

    candidate_pages = pages.where(may_have_tag(F.col("content"), "form"))
    parsed = parse_pages(
        candidate_pages,
        {"form", "input", "textarea", "select"},
        ["type", "name", "placeholder"],
    )
    forms = F.transform(
        dom.select_all(dom.is_tag("form")),
        lambda form: F.struct(dom.descendants(form).alias("elements")),
    )
    controls = explode_records(
        explode_records(parsed, forms, "form_no"),
        F.transform("elements", build_control_record),
        "pos",
    )
    return controls.withColumn("mirror_name", mirror_name())
