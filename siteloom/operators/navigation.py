"""Extract navigation menus from pages. Functions read the ``content`` column and pass other columns through."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions import dom
from siteloom.functions.text import (
    normalize_whitespace,
    join_text,
    empty_to_null,
    null_to_empty,
)
from siteloom.functions.urls import is_navigable, link_disposition
from siteloom.operators.joins import skew_join
from siteloom.operators.markup import explode_records, page_columns, parse_pages
from siteloom.sources.scratch import materialize


def with_menu(pages: DataFrame) -> DataFrame:
    """Replace ``content`` with ``menu``, an array of the page's navigation links (see ``nav_links`` for fields)."""
    parsed = _parse_menus(pages)
    return parsed.select(*page_columns(parsed), _menu_links().alias("menu"))


def nav_links(pages: DataFrame) -> DataFrame:
    """Return one row per anchor inside a nav element.

    Each link has its position in the page (``ord``), its list nesting ``depth``, ``href`` and ``link_target`` (null
    if missing or empty), its untrimmed ``label`` and the ``nav_id`` of the nearest enclosing nav.
    """
    return explode_records(_parse_menus(pages), _menu_links())


def filter_navigable_links(links: DataFrame) -> DataFrame:
    """Filter ``nav_links`` to navigable links and add ``disposition``, the window each link opens in."""
    navigable_links = links.where(is_navigable(F.col("href"), F.col("nav_id")))
    return navigable_links.withColumn(
        "disposition", link_disposition(F.col("link_target"))
    )


def render_menus(pages: DataFrame) -> DataFrame:
    """Render each page's links as ``menu_html``, the slide-in panel's flat, indented list, and add ``n_links``."""

    def render_link(link: Column) -> Column:
        target = null_to_empty(join_text(' target="', link["link_target"], '"'))
        href = null_to_empty(join_text(' href="', link["href"], '"'))
        indent = join_text('<span class="indent-', link["depth"], '"></span>')
        return join_text(
            '<a class="link depth-',
            link["depth"],
            '"',
            target,
            href,
            ">",
            indent,
            link["label"],
            "</a>",
        )

    rendered_cols = {
        "n_links": F.size("menu"),
        "menu_html": F.array_join(F.transform("menu", render_link), ""),
    }
    return with_menu(pages).withColumns(rendered_cols).drop("menu")


def detect_menu_drift(pages: DataFrame) -> DataFrame:
    """Compare each page's first nav with its site's most common menu, by link depths and labels.

    Menus are hashed before any shuffle. Pages without a menu are excluded.
    """
    anchors = F.filter(
        dom.descendants(dom.select_first(dom.is_tag("nav"))), dom.is_tag("a")
    )
    lines = F.transform(
        anchors,
        lambda a: join_text(_list_depth(a), " ", normalize_whitespace(dom.text_of(a))),
    )
    digest = F.unhex(F.sha2(empty_to_null(F.array_join(lines, "\n")), 256))
    menus = materialize(
        _parse_menus(pages).select("file_id", "site_id", digest.alias("menu"))
    ).dropna()
    variants = menus.groupBy("site_id", "menu").agg(
        F.count("*").alias("n_same"), F.min("file_id").alias("first_file")
    )
    baselines = variants.groupBy("site_id").agg(
        F.min_by("first_file", F.struct(-F.col("n_same"), "first_file")).alias(
            "standard_file_id"
        )
    )
    joined = skew_join(
        menus, skew_join(variants, baselines, ["site_id"]), ["site_id", "menu"]
    )
    has_drifted = F.col("first_file") != F.col("standard_file_id")
    return joined.select(
        "file_id", "site_id", "n_same", "standard_file_id", has_drifted.alias("drifted")
    )


def _parse_menus(pages: DataFrame) -> DataFrame:
    return parse_pages(
        pages, {"nav", "li", "a"}, ["href", "target", "id"], text_within="a"
    )


def _list_depth(anchor: Column) -> Column:
    return F.greatest(dom.count_ancestors(anchor, dom.is_tag("li")) - 1, F.lit(0))


def _menu_links() -> Column:
    def build_link(anchor: Column, nav: Column) -> Column:
        return F.struct(
            _list_depth(anchor).alias("depth"),
            empty_to_null(anchor["href"]).alias("href"),
            empty_to_null(anchor["target"]).alias("link_target"),
            dom.text_of(anchor).alias("label"),
            nav["id"].alias("nav_id"),
        )

    return dom.map_with_container(dom.is_tag("a"), dom.is_tag("nav"), build_link)
