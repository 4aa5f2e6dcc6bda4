SELECT form_id, tree, node_id, segment, n_respondents, n / n_train AS probability,
       probability * n_respondents AS expected_respondents, segment = top_class AS is_top
FROM (SELECT *, unnest(ylevels) AS segment, unnest(counts) AS n FROM current_nodes)
JOIN (SELECT file_id, node_id, count(*) AS n_respondents FROM routed WHERE segment IS NOT NULL GROUP BY ALL)
    USING (file_id, node_id)
