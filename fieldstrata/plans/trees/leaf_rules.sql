WITH conditions AS (
    SELECT file_id, node_id, via_variable AS variable, top_class AS segment, count(*) AS n_splits,
           bool_or(via_ncat > 1) AS is_categorical,
           max(via_index) FILTER (via_ncat = if(taken_id = 2 * via_id, 1, -1)) AS at_least,
           min(via_index) FILTER (via_ncat = if(taken_id = 2 * via_id, -1, 1)) AS below
    FROM nodes JOIN paths USING (file_id, node_id) WHERE nodes.variable IS NULL AND via_id != node_id
    GROUP BY file_id, node_id, via_variable, top_class
),
passing AS (
    SELECT p.file_id, p.node_id, via_variable AS variable, level, level_no, count(*) AS n_splits
    FROM paths p JOIN split_levels l ON l.file_id = p.file_id AND l.child_id = p.taken_id GROUP BY ALL
)
SELECT file_id, node_id, variable, segment, at_least, below,
       CASE WHEN is_categorical THEN coalesce(string_agg(level, '|' ORDER BY level_no), '') END AS levels
FROM conditions LEFT JOIN passing USING (file_id, node_id, variable, n_splits)
GROUP BY file_id, node_id, variable, segment, at_least, below, is_categorical
