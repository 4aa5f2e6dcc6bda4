-- Each level at each categorical split, with its code and the child that it leads to.
SELECT *, CASE code WHEN 1 THEN 2 * node_id WHEN 3 THEN 2 * node_id + 1 END AS child_id
FROM (
    SELECT file_id, node_id, unnest(levels) AS level, generate_subscripts(levels, 1) AS level_no,
           unnest(codes[:len(levels)]) AS code
    FROM (
        SELECT file_id, node_id, from_json(model -> ('/xlevels/' || variable), '["VARCHAR"]') AS levels,
               from_json(model -> 'csplit', '[["INTEGER"]]')[split_index::BIGINT] AS codes
        FROM nodes JOIN model_files USING (file_id) WHERE ncat > 1
    )
)
