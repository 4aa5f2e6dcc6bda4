SELECT file_id, node_id, nullif(node_id // 2, 0) AS parent_id, (len(ids) - 1)::INTEGER AS depth,
       array_to_string(ids, '/') AS path, coalesce(asked, '') AS asked,
       (row_number() OVER (PARTITION BY file_id ORDER BY ids))::INTEGER AS position, n_leaves
FROM (SELECT file_id, node_id, list(via_id ORDER BY via_depth) AS ids,
             string_agg(via_variable, '/' ORDER BY via_depth) FILTER (via_id != node_id) AS asked
      FROM paths GROUP BY file_id, node_id)
JOIN (SELECT file_id, via_id AS node_id, count(*) AS n_leaves
      FROM paths JOIN nodes USING (file_id, node_id) WHERE variable IS NULL GROUP BY file_id, via_id)
    USING (file_id, node_id)
