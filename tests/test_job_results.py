"""Test every exact batch job against its SQL or brute-force reference on sample, edge-case and empty tables."""

import re

import pytest

from siteloom.cli import BATCH_JOBS
from siteloom.plans.sql import get_sql_statements
from siteloom.session import changed_settings
from tests.expected import interactions, layout, links, pages, styles
from tests.support.spark import (
    LOW_THRESHOLD_CONF,
    get_physical_plan,
    run_for_selected_tests,
)
from tests.support.tables import assert_same_rows, write_tables

SQL_STATEMENTS = get_sql_statements()
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (pages, links, styles, layout, interactions)
    for name in BATCH_JOBS
    if hasattr(module, name)
}
JOBS_THAT_SPLIT_HOT_KEYS = """
    block_tree_order breakpoint_disagreement breakpoint_lookup breakpoint_query_filter breakpoint_table_audit
    breakpoint_transitions click_throttle dead_link_clicks declaration_reach file_version_history gallery_top_images
    gallery_viewer_sessions grid_row_layout image_load_latency image_reveal_state named_condition_filter
    page_click_depth page_link_components page_link_rank page_setup panel_sessions panel_toggle_state prioritize_blocks
    reorder_replay restore_block_order site_event_rate_limit stylesheet_import_closure swipe_gestures
    swipe_threshold_sweep visitor_journeys asset_change_impact form_submit_attribution panel_hide_resets""".split()


def check_job(spark, name, tables):
    result_df = BATCH_JOBS[name](spark, tables.folder)
    if name in SQL_STATEMENTS:
        columns, expected = tables.sql(SQL_STATEMENTS[name])
        assert result_df.columns == columns
    else:
        expected = list(REFERENCE_IMPLEMENTATIONS[name](tables))
    assert_same_rows(result_df, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    return len(expected)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def checks(request, spark):
    tables = request.getfixturevalue(request.param)
    return tables, run_for_selected_tests(
        request, lambda name: check_job(spark, name, tables)
    )


@pytest.fixture(scope="module")
def checks_with_tiny_tasks(request, spark, odd):
    with changed_settings(spark, LOW_THRESHOLD_CONF):
        return run_for_selected_tests(request, lambda name: check_job(spark, name, odd))


@pytest.mark.parametrize("name", [*SQL_STATEMENTS, *REFERENCE_IMPLEMENTATIONS])
def test_job_returns_expected_rows(name, checks, empty):
    tables, futures = checks
    assert futures[name].result() > 0 or tables is empty


@pytest.mark.parametrize("name", JOBS_THAT_SPLIT_HOT_KEYS)
def test_hot_key_splitting_preserves_results(name, checks_with_tiny_tasks):
    assert checks_with_tiny_tasks[name].result() > 0


def test_block_tree_order_handles_single_site_and_cross_site_trees(
    spark, odd, tmp_path
):
    cross_site_blocks = [vars(block) for block in odd.rows("layout_blocks")]
    single_site_blocks = [
        {
            **block,
            "site_id": 0,
            "block_id": -block["block_id"],
            "parent_id": block["parent_id"] and -block["parent_id"],
        }
        for block in cross_site_blocks
    ]
    check_job(
        spark,
        "block_tree_order",
        write_tables(tmp_path, layout_blocks=cross_site_blocks + single_site_blocks),
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_reorder_replay_handles_calls_skewed_to_one_block(spark, odd, tmp_path):
    blocks = [
        vars(block) for block in odd.rows("layout_blocks") if block.parent_id == 1
    ]
    skewed_ids = [block["block_id"] for block in blocks[:3]] + [
        blocks[3]["block_id"]
    ] * 20
    calls = [
        {**vars(call), "block_id": skewed_ids[call.call_id % len(skewed_ids)]}
        for call in odd.rows("reorder_calls")
    ]
    check_job(
        spark,
        "reorder_replay",
        write_tables(tmp_path, layout_blocks=blocks, reorder_calls=calls),
    )
