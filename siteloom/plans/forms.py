"""Jobs that process the form snapshots sent on load, submit and reset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteloom.operators import forms
from siteloom.sources.tables import read_table, overwrite_table


def placeholder_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each control's displayed value on form load, using the placeholder for empty text controls."""
    filled = forms.fill_defaults(_read_form_snapshots(spark, data_dir, "load"))
    return filled.select(
        "form_id", "pos", "shown_value", "shows_placeholder"
    ).distinct()


def form_submit_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each submitted form's payload, excluding placeholders and mirrors, and write ``form_payloads``."""
    return overwrite_table(
        forms.build_submit_payloads(_read_form_snapshots(spark, data_dir, "submit")),
        out_dir,
        "form_payloads",
    )


def form_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each control after its form is reset."""
    reset_fields = forms.reset_by_type(_read_form_snapshots(spark, data_dir, "reset"))
    return reset_fields.select(
        "form_id", "pos", "field_type", "new_value", "new_checked", "shows_placeholder"
    ).distinct()


def password_mirror_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each password control or its placeholder mirror is visible after a form load or reset."""
    states = forms.compute_mirror_states(read_table(spark, data_dir, "form_fields"))
    return states.select(
        "form_id", "pos", "form_event", "showing", "mirror_name", "mirror_text"
    ).distinct()


def form_field_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each field was submitted filled in, empty or still showing its placeholder, per site."""
    return forms.compute_field_completion(
        _read_form_snapshots(spark, data_dir, "submit")
    )


def _read_form_snapshots(
    spark: SparkSession, data_dir: str, form_event: str
) -> DataFrame:
    return read_table(spark, data_dir, "form_fields").where(
        F.col("form_event") == form_event
    )
