SELECT decl_id, n, if(n <> 0 AND abs(n) <= size, value_items[1:place - 1] || value_items[place + 1:], NULL) AS remaining
FROM (
    SELECT *, len(value_items) AS size, if(n > 0, n, size + n + 1) AS place
    FROM style_decls, (SELECT unnest([1, 3, -1, -2, 0]) AS n)
)
