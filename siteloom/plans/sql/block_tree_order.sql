WITH RECURSIVE walk AS (
    SELECT block_id, block_id AS root_id, [block_id] AS line, []::BIGINT[] AS route
    FROM layout_blocks WHERE parent_id IS NULL
    UNION ALL
    SELECT b.block_id, w.root_id, w.line || [b.block_id], w.route || [b.pos, b.block_id]
    FROM layout_blocks b JOIN walk w ON b.parent_id = w.block_id
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY root_id ORDER BY route) - 1 AS doc_order FROM walk
), sizes AS (
    SELECT block_id, count(*) AS subtree_size FROM (SELECT unnest(line) AS block_id FROM walk) GROUP BY block_id
)
SELECT block_id, root_id IS NOT NULL AS attached, root_id, (len(line) - 1)::INT AS depth, subtree_size, doc_order
FROM layout_blocks LEFT JOIN ordered USING (block_id) LEFT JOIN sizes USING (block_id)
