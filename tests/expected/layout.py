from tests.support.tables import grouped

BREAKPOINT_SUFFIXES = [
    ("", 10**9),
    ("-xlarge", 1920),
    ("-large", 1280),
    ("-medium", 1152),
    ("-small", 736),
    ("-xsmall", 480),
]


def _group_sibling_blocks(tables):
    children = [
        block for block in tables.rows("layout_blocks") if block.parent_id is not None
    ]
    return grouped(children, "parent_id", "pos block_id")


def reorder_replay(tables):
    children_by_parent = {
        parent_id: [block.block_id for block in blocks]
        for parent_id, blocks in _group_sibling_blocks(tables).items()
    }
    siblings_by_block = {
        block_id: siblings
        for siblings in children_by_parent.values()
        for block_id in siblings
    }
    restore_after = {}
    for call in sorted(
        tables.rows("reorder_calls"), key=lambda call: (call.ts, call.call_id)
    ):
        block_id, siblings = call.block_id, siblings_by_block.get(call.block_id)
        if (
            siblings
            and call.to_front
            and block_id not in restore_after
            and siblings[0] != block_id
        ):
            restore_after[block_id] = siblings[siblings.index(block_id) - 1]
            siblings.insert(0, siblings.pop(siblings.index(block_id)))
        elif not call.to_front and block_id in restore_after:
            siblings.remove(block_id)
            siblings.insert(siblings.index(restore_after.pop(block_id)) + 1, block_id)
    return [
        (block_id, parent_id, pos, restore_after.get(block_id))
        for parent_id, siblings in children_by_parent.items()
        for pos, block_id in enumerate(siblings)
    ]


def _size(class_names, prefix, suffixes, default):
    for suffix in reversed(suffixes):
        for n in range(12, 0, -1):
            if f"{prefix}-{n}{suffix}" in class_names:
                return n
    return default


def grid_row_layout(tables):
    classes_by_block = {
        block.block_id: (block.class_names or "").split()
        for block in tables.rows("layout_blocks")
    }
    grid_rows = [
        cells
        for parent_id, cells in _group_sibling_blocks(tables).items()
        if "row" in classes_by_block.get(parent_id, [])
    ]
    for width in (400, 700, 1000, 1500, 2000):
        active_suffixes = [
            suffix for suffix, max_width in BREAKPOINT_SUFFIXES if width <= max_width
        ]
        important_classes = {f"imp{suffix}" for suffix in active_suffixes}
        for cells in grid_rows:
            line_no = used_columns = 0
            for cell_id in sorted(
                (cell.block_id for cell in cells),
                key=lambda block_id: important_classes.isdisjoint(
                    classes_by_block[block_id]
                ),
            ):
                span = _size(classes_by_block[cell_id], "col", active_suffixes, 12)
                offset = _size(classes_by_block[cell_id], "off", active_suffixes, 0)
                if used_columns and used_columns + offset + span > 12:
                    line_no, used_columns = line_no + 1, 0
                yield cell_id, width, span, offset, line_no, used_columns + offset
                used_columns += offset + span
