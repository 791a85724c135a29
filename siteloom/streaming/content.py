"""Stream processing of form submissions and page uploads. Late rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteloom.functions.urls import is_page
from siteloom.operators.forms import drop_mirror_fields, strip_defaults
from siteloom.operators.navigation import with_menu
from siteloom.operators.revisions import (
    FILE_KEY,
    REVISION_SCHEMA,
    get_newer_revisions,
    build_initial_revisions,
)
from siteloom.streaming.lookups import looking_up
from siteloom.streaming.output import StreamOutput

CLEAN_FIELD_SCHEMA = "form_id bigint, pos int, site_id bigint, field_name string, clean_value string, blanked boolean"
NAV_INDEX_SCHEMA = f"{REVISION_SCHEMA}, links array<struct<depth: int, href: string>>"


def clean_submitted_fields(fields: DataFrame, output: StreamOutput) -> DataFrame:
    """Append cleaned, deduplicated submitted fields to ``clean_fields`` and return the table.

    Placeholder values are blanked and mirror fields are dropped. Duplicates can arrive at any time, so the state store
    retains every (form_id, pos) key indefinitely, but no other columns.
    """
    cleaned = (
        strip_defaults(
            drop_mirror_fields(fields.where(F.col("form_event") == "submit"))
        )
        .select("form_id", "pos", "site_id", "field_name", "clean_value", "blanked")
        .dropDuplicates(["form_id", "pos"])
    )
    output.run(output.into_table(cleaned, "clean_fields"))
    return output.read("clean_fields", CLEAN_FIELD_SCHEMA)


def index_navigation(
    changes: DataFrame, pages: DataFrame, output: StreamOutput
) -> DataFrame:
    """Apply page uploads and deletions to ``nav_index`` and return one row per indexed link.

    The index is initialized from the published ``pages``. It has one row per page, so an upload replaces all of the
    page's links atomically and a deletion clears them. Superseded uploads are not parsed.
    """
    index = output.keyed_table("nav_index", NAV_INDEX_SCHEMA, FILE_KEY)
    if not index.exists():
        index.upsert(_with_nav_links(build_initial_revisions(pages)), version=0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        index.upsert(
            _with_nav_links(
                get_newer_revisions(
                    batch_df, lookup.rows(batch_df, before=batch_id + 1)
                )
            ),
            version=batch_id + 1,
        )

    with looking_up(index) as lookup:
        output.run(
            output.in_steps(changes.where(is_page(F.col("path"))), process_batch)
        )
    return (
        index.read()
        .select(*FILE_KEY, F.posexplode("links").alias("ord", "link"))
        .select(*FILE_KEY, "ord", "link.*")
    )


def _with_nav_links(revisions: DataFrame) -> DataFrame:
    links = F.transform(
        "menu",
        lambda link: F.struct(link["depth"].alias("depth"), link["href"].alias("href")),
    )
    return with_menu(revisions).withColumn("links", links)
