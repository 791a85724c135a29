SELECT decl_id, [replace(item, 'ease', 'ease-out') FOR item IN value_items] AS new_items,
       coalesce(len([item FOR item IN value_items IF contains(item, 'ease')]), 0)::INT AS n_changed
FROM style_decls
