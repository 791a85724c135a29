"""Jobs that extract content and structure from hosted pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteloom.functions.text import count_occurrences, replace_text
from siteloom.operators import content, navigation
from siteloom.sources.tables import (
    load_pages,
    read_table,
    overwrite_table,
    use_all_cores,
)


def nav_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's navigation links with their order and nesting depth."""
    return navigation.nav_links(load_pages(spark, data_dir)).drop("nav_id")


def navigable_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the navigable menu links of hosted and crawled pages, with each link's target window."""
    hosted = load_pages(spark, data_dir).select(
        F.lit("hosted").alias("corpus"), F.col("file_id").alias("page_id"), "content"
    )
    crawled = read_table(spark, data_dir, "pages").select(
        F.lit("crawled").alias("corpus"), "page_id", F.col("html").alias("content")
    )
    links = navigation.nav_links(hosted.unionByName(use_all_cores(crawled)))
    return navigation.filter_navigable_links(links).select(
        "corpus", "page_id", "ord", "href", "disposition"
    )


def nav_menu_render(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Render each page's navigation as slide-in panel markup and write it to ``nav_menus``."""
    return overwrite_table(
        navigation.render_menus(load_pages(spark, data_dir, "site_id")),
        out_dir,
        "nav_menus",
    )


def nav_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each page's manually copied menu for drift from its site's most common menu."""
    return navigation.detect_menu_drift(load_pages(spark, data_dir, "site_id"))


def media_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the gallery links that open in the image viewer."""
    return content.media_links(load_pages(spark, data_dir))


def image_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the images that legacy browsers render as backgrounds, with their position and style value."""
    return content.extract_image_refs(load_pages(spark, data_dir))


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title, language, character set and meta tags."""
    return content.extract_page_metadata(load_pages(spark, data_dir))


def page_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's heading hierarchy and the text under each heading."""
    return content.page_outline(load_pages(spark, data_dir))


def page_element_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each page's element tree into rows so that structure can be queried across sites."""
    return content.element_tree(load_pages(spark, data_dir))


def scroll_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the target element type and scroll direction of each smooth-scrolling link."""
    return content.extract_scroll_links(load_pages(spark, data_dir))


def catalog_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cards on list pages as catalog records with link, title and summary."""
    return content.extract_catalog_cards(load_pages(spark, data_dir))


def form_control_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the controls of every live form, including the mirror field required by each password control."""
    return content.form_controls(load_pages(spark, data_dir))


def file_text_replace(
    spark: SparkSession, data_dir: str, search: str = "../../", replacement: str = "/"
) -> DataFrame:
    """Replace a literal string in every file. By default, rewrite ``../../`` links as root-relative links."""
    return read_table(spark, data_dir, "site_files").select(
        "file_id",
        replace_text(F.col("content"), search, replacement).alias("new_content"),
        count_occurrences(F.col("content"), search).alias("n_replaced"),
    )
