SELECT form_id, version_name, variable,
       (row_number() OVER (PARTITION BY form_id, version_name ORDER BY variable))::INTEGER AS position,
       count(*) AS n_splits, count(DISTINCT tree) AS n_trees, min(depth) AS min_depth
FROM nodes SEMI JOIN version_trees USING (file_id) WHERE variable IS NOT NULL
GROUP BY form_id, version_name, variable
