WITH last_calls AS (
    SELECT * FROM reorder_calls QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY ts DESC, call_id DESC) = 1
)
SELECT block_id, parent_id, call_id IS NOT NULL AS raised,
       (row_number() OVER (PARTITION BY parent_id ORDER BY ts DESC NULLS LAST, call_id DESC, pos, block_id) - 1)::INT
           AS new_pos
FROM layout_blocks LEFT JOIN (SELECT * FROM last_calls WHERE to_front) USING (block_id)
WHERE parent_id IS NOT NULL
