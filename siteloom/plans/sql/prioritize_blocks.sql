SELECT block_id, parent_id, old_pos,
       (row_number() OVER (PARTITION BY parent_id ORDER BY if(pinned, -old_pos - 1, old_pos)) - 1)::INT AS new_pos
FROM (
    SELECT *, (row_number() OVER (PARTITION BY parent_id ORDER BY pos, block_id) - 1)::INT AS old_pos
    FROM layout_blocks WHERE parent_id IS NOT NULL
)
