"""CSS classes, gutters and cell layout for the theme's twelve-column grid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions.ranges import TYPICAL_WIDTHS, tiered_value
from siteloom.functions.text import WHITE_SPACE, has_token, join_text
from siteloom.operators.joins import skew_join
from siteloom.operators.locks import accept_under_lock
from siteloom.operators.sequences import Sequences, total
from siteloom.operators.variants import fan_out
from siteloom.sources.scratch import materialize

GRID_COLUMNS = 12
GUTTER_MULTIPLIERS = (0.0, 0.25, 0.5, 1.0, 1.5, 2.0)
DEFAULT_GUTTER_REM = 1.5
# Maximum viewport width for each breakpoint suffix. Later entries override earlier ones.
MAX_WIDTH_BY_SUFFIX = {
    "-xlarge": 1920,
    "-large": 1280,
    "-medium": 1152,
    "-small": 736,
    "-xsmall": 480,
}


def expand_grid(suffixes: DataFrame, n_columns: int = GRID_COLUMNS) -> DataFrame:
    """Expand each ``suffix`` into (class_name, property, amount) rows for its width, offset and priority classes."""
    size_classes = [
        (f"{prefix}-{n}", css_property, 100 * n / n_columns)
        for n in range(1, n_columns + 1)
        for prefix, css_property in (("col", "width"), ("off", "margin-left"))
    ]
    classes = [*size_classes, ("imp", "order", -1.0)]
    stack_expr = F.stack(
        F.lit(len(classes)), *[F.lit(value) for row in classes for value in row]
    )
    expanded = suffixes.select(
        "*", stack_expr.alias("class_name", "property", "amount")
    )
    return expanded.withColumn("class_name", F.concat("class_name", "suffix")).drop(
        "suffix"
    )


def build_gutter_rules(sites: DataFrame) -> DataFrame:
    """Return the cell padding and offsetting row margins, in rem, for each site and gutter multiplier."""
    multiplier = F.col("multiplier")
    gutter_x, gutter_y = _scaled_gutters(multiplier)
    selector = F.when(multiplier == 1, ".row").otherwise(
        join_text(".row.gtr-", (multiplier * 100).cast("int"))
    )
    spacing_cols = _spacing_columns(
        padding_left=gutter_x,
        padding_top=gutter_y,
        margin_left=-gutter_x,
        margin_top=-gutter_y,
        uniform_margin_top=-gutter_x,
    )
    rules = fan_out(sites, "multiplier", GUTTER_MULTIPLIERS)
    return rules.select(
        "site_id", selector.alias("selector"), "multiplier", *spacing_cols
    )


def compute_cell_gutters(blocks: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each grid cell's padding and its row's offsetting margins, in rem.

    The row's widest gutter class takes precedence, and 'gtr-uniform' sets the vertical gutter to the horizontal one.
    """
    class_names = F.col("class_names")
    class_multipliers = [
        F.when(has_token(class_names, f"gtr-{100 * scale:.0f}"), scale)
        for scale in GUTTER_MULTIPLIERS
        if scale != 1
    ]
    grid_rows = blocks.where(has_token(class_names, "row")).select(
        F.col("block_id").alias("parent_id"),
        "site_id",
        F.coalesce(F.greatest(*class_multipliers), F.lit(1.0)).alias("multiplier"),
        has_token(class_names, "gtr-uniform").alias("is_uniform"),
    )
    gutter_x, base_gutter_y = _scaled_gutters(F.col("multiplier"))
    gutter_y = F.when(F.col("is_uniform"), gutter_x).otherwise(base_gutter_y)
    spacing_cols = _spacing_columns(
        padding_left=gutter_x,
        padding_top=gutter_y,
        row_margin_left=-gutter_x,
        row_margin_top=-gutter_y,
    )
    row_spacing = skew_join(grid_rows, sites, ["site_id"], "left").select(
        "parent_id", "multiplier", "is_uniform", *spacing_cols
    )
    return skew_join(blocks.select("block_id", "parent_id"), row_spacing, ["parent_id"])


def lay_out_rows(
    blocks: DataFrame, widths: Sequence[int] = TYPICAL_WIDTHS
) -> DataFrame:
    """Compute ``span``, ``indent``, ``line_no`` and ``start_col`` for each grid cell and viewport width.

    Line wrapping is modeled as a lock measured in columns: the first cell of a line holds it for twelve columns,
    and the first cell that overflows that range starts the next line.
    """
    units = F.col("indent") + F.col("span")
    preceding_units = F.col("units_so_far") - units
    cells = Sequences.of(
        materialize(_resolve_cell_sizes(blocks, widths)),
        ["parent_id", "width"],
        ["priority", "pos", "block_id"],
    ).running(units_so_far=total(units))
    wrapped = accept_under_lock(
        cells, F.col("units_so_far"), preceding_units + GRID_COLUMNS + 1
    )
    line_start = F.col("locked_until") - GRID_COLUMNS - 1
    return wrapped.running(lines=total(F.col("accepted"))).rows.select(
        "block_id",
        "width",
        "span",
        "indent",
        (F.col("lines") - 1).cast("int").alias("line_no"),
        (preceding_units - line_start + F.col("indent")).cast("int").alias("start_col"),
    )


def _scaled_gutters(multiplier: Column) -> tuple[Column, Column]:
    """Return a site's horizontal and vertical gutters, scaled by ``multiplier``."""
    return (
        F.coalesce("gutter_cols", F.lit(DEFAULT_GUTTER_REM)) * multiplier,
        F.zeroifnull("gutter_rows") * multiplier,
    )


def _spacing_columns(**spacing: Column) -> list[Column]:
    # Adding zero normalizes -0.0 to 0.0.
    return [(amount + 0.0).alias(name) for name, amount in spacing.items()]


def _resolve_cell_sizes(blocks: DataFrame, widths: Sequence[int]) -> DataFrame:
    suffixes = ["", *MAX_WIDTH_BY_SUFFIX]
    grid_rows = blocks.where(has_token(F.col("class_names"), "row")).select(
        F.col("block_id").alias("parent_id")
    )
    breakpoint_values = {
        "span": [_max_class_number("col", suffix) for suffix in suffixes],
        "indent": [_max_class_number("off", suffix) for suffix in suffixes],
        "priority": [
            F.when(has_token(F.col("class_names"), f"imp{suffix}"), -1)
            for suffix in suffixes
        ],
    }
    cells = skew_join(blocks, grid_rows, ["parent_id"], "left_semi").select(
        "block_id",
        "parent_id",
        "pos",
        *[F.array(*values).alias(name) for name, values in breakpoint_values.items()],
    )

    def resolve_for_width(name: str, default: int) -> Column:
        tiers = [
            (max_width, F.col(name)[index])
            for index, max_width in enumerate(MAX_WIDTH_BY_SUFFIX.values(), 1)
        ]
        return tiered_value(
            F.col("width"), F.coalesce(F.col(name)[0], F.lit(default)), tiers
        )

    defaults = {"span": GRID_COLUMNS, "indent": 0, "priority": 0}
    return fan_out(cells, "width", widths).withColumns(
        {name: resolve_for_width(name, default) for name, default in defaults.items()}
    )


def _max_class_number(prefix: str, suffix: str) -> Column:
    """Return the largest N among a block's ``prefix-N`` classes with the given suffix, or null if none match."""
    numbers = "|".join(map(str, range(1, GRID_COLUMNS + 1)))
    pattern = f"(?<![^{WHITE_SPACE}]){prefix}-({numbers}){suffix}(?![^{WHITE_SPACE}])"
    return F.array_max(
        F.regexp_extract_all("class_names", F.lit(pattern), 1).cast("array<int>")
    )
