"""Column expressions for placeholder handling in form controls. They read columns of the ``form_fields`` table.

Legacy browsers do not support placeholders, so the theme's polyfill writes them into the value and adds a plain-text
mirror field for each password control. Both must be undone before a value can be trusted. All comparisons are exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteloom.functions.text import join_text, empty_to_null

MIRROR_SUFFIX = "-polyfill-field"

# Control types, grouped by behavior.
PLACEHOLDER_TYPES = ("text", "textarea")
TEXT_INPUT_TYPES = ("text", "password", "textarea")
CHECKABLE_TYPES = ("checkbox", "radio")
BUTTON_TYPES = ("submit", "reset")


def has_type(*types: str) -> Column:
    """Check whether the control has one of the given types; false if its type is null."""
    return F.col("field_type").isin(*types).eqNullSafe(True)


def is_mirror() -> Column:
    """Check whether the control is the polyfill's mirror of a password control."""
    return has_type(*TEXT_INPUT_TYPES) & F.col("field_name").endswith(
        MIRROR_SUFFIX
    ).eqNullSafe(True)


def mirror_name() -> Column:
    """Return the mirror field name for a named password control, or null for other controls."""
    return F.when(
        has_type("password"),
        join_text(empty_to_null(F.col("field_name")), MIRROR_SUFFIX),
    )


def value_equals_placeholder() -> Column:
    """Check whether the value is non-empty and equal to the placeholder."""
    return (empty_to_null(F.col("field_value")) == F.col("placeholder")).eqNullSafe(
        True
    )
