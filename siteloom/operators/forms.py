"""Transform form snapshots taken at load, submit and reset. Row-wise transformations also support streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteloom.functions.forms import (
    BUTTON_TYPES,
    PLACEHOLDER_TYPES,
    CHECKABLE_TYPES,
    TEXT_INPUT_TYPES,
    has_type,
    value_equals_placeholder,
    is_mirror,
    mirror_name,
)
from siteloom.functions.text import is_empty, null_to_empty


def fill_defaults(fields: DataFrame) -> DataFrame:
    """Add each control's display state on load: ``shown_value`` and the ``shows_placeholder`` flag."""
    shows_placeholder = has_type(*PLACEHOLDER_TYPES) & (
        is_empty(F.col("field_value")) | value_equals_placeholder()
    )
    shown_value = F.when(
        shows_placeholder, null_to_empty(F.col("placeholder"))
    ).otherwise(F.col("field_value"))
    return fields.withColumns(
        {"shown_value": shown_value, "shows_placeholder": shows_placeholder}
    )


def strip_defaults(fields: DataFrame) -> DataFrame:
    """Add ``clean_value``, with unedited placeholder text replaced by '', and a ``blanked`` flag for those rows."""
    is_blanked = has_type(*TEXT_INPUT_TYPES) & value_equals_placeholder()
    return fields.withColumns(
        {
            "clean_value": F.when(is_blanked, "").otherwise(F.col("field_value")),
            "blanked": is_blanked,
        }
    )


def drop_mirror_fields(fields: DataFrame) -> DataFrame:
    """Filter out password mirror fields."""
    return fields.where(~is_mirror())


def reset_by_type(fields: DataFrame) -> DataFrame:
    """Add each control's state after a reset: ``new_value``, ``new_checked`` and ``shows_placeholder``."""
    default = F.col("default_value")
    shows_placeholder = has_type(*PLACEHOLDER_TYPES) & is_empty(default)
    new_value = (
        F.when(has_type(*BUTTON_TYPES, *CHECKABLE_TYPES), F.col("field_value"))
        .when(has_type("select"), F.get("choices", 0))
        .when(shows_placeholder, null_to_empty(F.col("placeholder")))
        .otherwise(null_to_empty(default))
    )
    new_checked = F.when(has_type(*CHECKABLE_TYPES), default).otherwise(
        F.col("checked")
    )
    return fields.withColumns(
        {
            "new_value": new_value,
            "new_checked": new_checked,
            "shows_placeholder": shows_placeholder,
        }
    )


def compute_mirror_states(fields: DataFrame) -> DataFrame:
    """Return password controls at load and reset, with the visible field in ``showing``: 'password' or 'mirror'.

    While the control is empty, its mirror field (``mirror_name``) replaces it and displays ``mirror_text``.
    """
    event = F.col("form_event")
    shows_mirror = is_empty(
        F.when(event == "load", F.col("field_value")).otherwise(F.col("default_value"))
    )
    return fields.where(
        event.isin("load", "reset") & (F.col("field_type") == "password")
    ).withColumns(
        {
            "showing": F.when(shows_mirror, "mirror").otherwise("password"),
            "mirror_name": mirror_name(),
            "mirror_text": F.when(shows_mirror, null_to_empty(F.col("placeholder"))),
        }
    )


def build_submit_payloads(fields: DataFrame) -> DataFrame:
    """Return one row per submitted form with its submitted field names and cleaned values, in control order."""
    is_unchecked = has_type(*CHECKABLE_TYPES) & is_empty(F.col("checked"))
    is_excluded = (
        is_mirror()
        | is_empty(F.col("field_name"))
        | has_type(*BUTTON_TYPES)
        | is_unchecked
    )
    payload_entry = F.struct(
        "pos",
        "field_name",
        null_to_empty(F.col("clean_value")).alias("value"),
        "blanked",
    )
    # collect_set deduplicates rows on the map side, avoiding a separate shuffle.
    forms = (
        strip_defaults(fields)
        .groupBy("form_id")
        .agg(
            F.min("ts").alias("submitted_at"),
            F.sort_array(F.collect_set(F.when(~is_excluded, payload_entry))).alias(
                "payload"
            ),
            F.size(F.collect_set(F.when(is_mirror(), F.col("pos")))).alias("n_mirrors"),
        )
    )
    names = F.col("payload.field_name").alias("field_names")
    values = F.col("payload.value").alias("field_values")
    n_blanked = F.size(F.array_remove("payload.blanked", False)).alias("n_blanked")
    return forms.select(
        "form_id", "submitted_at", names, values, n_blanked, "n_mirrors"
    )


def compute_field_completion(fields: DataFrame) -> DataFrame:
    """Count empty, untouched and filled text inputs per site and field name, with fill rate and mean filled length."""
    state = (
        F.when(is_empty(F.col("field_value")), "empty")
        .when(value_equals_placeholder(), "untouched")
        .otherwise("filled")
    )
    controls = (
        drop_mirror_fields(fields)
        .where(has_type(*TEXT_INPUT_TYPES) & ~is_empty(F.col("field_name")))
        .select(
            "form_id",
            "pos",
            "site_id",
            "field_name",
            state.alias("state"),
            F.length("field_value").alias("chars"),
        )
        .distinct()
    )
    is_filled = F.col("state") == "filled"
    return controls.groupBy("site_id", "field_name").agg(
        *[
            F.count_if(F.col("state") == name).alias(f"n_{name}")
            for name in ("empty", "untouched", "filled")
        ],
        (F.count_if(is_filled) / F.count("*")).alias("fill_rate"),
        F.avg(F.when(is_filled, F.col("chars"))).alias("avg_chars"),
    )
