SELECT file_id, node_id, form_id, version_name, tree, variable IS NULL AS is_leaf, variable,
       CASE WHEN ncat = -1 THEN '<' WHEN ncat = 1 THEN '>=' WHEN ncat > 1 THEN 'in' END AS left_test,
       CASE WHEN ncat <= 1 THEN split_index END AS cut, left_levels, right_levels, absent_levels,
       n_train, top_class AS segment, top_count / n_train AS confidence
FROM nodes LEFT JOIN (
    SELECT file_id, node_id,
           coalesce(string_agg(level, '|' ORDER BY level_no) FILTER (code = 1), '') AS left_levels,
           coalesce(string_agg(level, '|' ORDER BY level_no) FILTER (code = 3), '') AS right_levels,
           coalesce(string_agg(level, '|' ORDER BY level_no) FILTER (code = 2), '') AS absent_levels
    FROM split_levels GROUP BY ALL
) USING (file_id, node_id)
