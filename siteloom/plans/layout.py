"""Jobs that process the layout grid and the page editor's block trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteloom.functions.text import join_text
from siteloom.operators import grid, ordering
from siteloom.operators.joins import skew_join
from siteloom.operators.ranges import get_site_ranges
from siteloom.operators.trees import compute_tree_order
from siteloom.sources.tables import read_table, overwrite_table


def grid_column_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each site's twelve-column grid classes, both unsuffixed and suffixed for each of its style ranges."""
    sites = read_table(spark, data_dir, "sites").select("site_id")
    named_ranges = get_site_ranges(
        read_table(spark, data_dir, "breakpoints"), "style"
    ).where(F.col("bp_name") != "")
    suffixes = skew_join(named_ranges, sites, ["site_id"], "left_semi").select(
        "site_id", join_text("-", F.col("bp_name")).alias("suffix")
    )
    return grid.expand_grid(sites.withColumn("suffix", F.lit("")).unionByName(suffixes))


def grid_gutter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each site's grid spacing rules for the six gutter multipliers."""
    return grid.build_gutter_rules(read_table(spark, data_dir, "sites"))


def grid_cell_gutters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid cell's effective spacing from its row's gutter classes and its site's gutters."""
    return grid.compute_cell_gutters(
        read_table(spark, data_dir, "layout_blocks"),
        read_table(spark, data_dir, "sites"),
    )


def grid_row_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cell positions for each grid row at typical viewport widths."""
    return grid.lay_out_rows(read_table(spark, data_dir, "layout_blocks"))


def prioritize_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order sibling blocks with pinned blocks first."""
    return ordering.prioritize(
        read_table(spark, data_dir, "layout_blocks"), F.col("pinned")
    )


def restore_block_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the saved order of sibling blocks, keeping those still prioritized by their last reorder call first."""
    blocks = read_table(spark, data_dir, "layout_blocks")
    calls = read_table(spark, data_dir, "reorder_calls")
    return ordering.restore_order(blocks, calls)


def reorder_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all logged moves to the front and back, and write the resulting sibling order to ``block_order``."""
    blocks = read_table(spark, data_dir, "layout_blocks")
    calls = read_table(spark, data_dir, "reorder_calls")
    return overwrite_table(ordering.replay_moves(blocks, calls), out_dir, "block_order")


def block_tree_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's root, depth, subtree size and document order, or flag it as detached."""
    return compute_tree_order(read_table(spark, data_dir, "layout_blocks"))
