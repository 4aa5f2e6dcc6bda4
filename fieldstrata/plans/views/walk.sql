-- Routes the rows of `walkers`, which name their tree in file_id and hold their answers.
WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS walker, * FROM walkers),
given AS (
    SELECT walker, unnest(['age', 'hh_size', 'children', 'spend', 'savings', 'clinic_km']) AS variable,
           nullif(unnest([age, hh_size, children, spend, savings, clinic_km]), 'NaN'::DOUBLE) AS number
    FROM numbered
    UNION ALL BY NAME
    SELECT walker, unnest(['livelihood', 'education', 'water_source', 'has_phone']) AS variable,
           unnest([livelihood, education, water_source, has_phone::VARCHAR]) AS level
    FROM numbered
),
visits AS (
    SELECT walker, file_id, 1::BIGINT AS node_id FROM numbered WHERE file_id IS NOT NULL
    UNION ALL
    SELECT walker, file_id,
           CASE ncat WHEN -1 THEN 2 * node_id + (number >= split_index)::INTEGER
                     WHEN 1 THEN 2 * node_id + (number < split_index)::INTEGER
                     ELSE child_id END
    FROM visits JOIN nodes USING (file_id, node_id) JOIN given USING (walker, variable)
    LEFT JOIN split_levels USING (file_id, node_id, level)
),
ends AS (
    SELECT walker, tree, node_id, variable, level, top_class, top_count, n_train,
           CASE WHEN variable IS NULL THEN 'leaf'
                WHEN trim(level, ' ') != '' THEN 'dead_end' ELSE 'missing_answer' END AS ending
    FROM (SELECT walker, file_id, max(node_id) AS node_id FROM visits GROUP BY ALL)
    JOIN nodes USING (file_id, node_id) LEFT JOIN given USING (walker, variable)
)
SELECT numbered.* EXCLUDE (walker), tree, node_id, variable, level, coalesce(ending, 'no_model') AS status,
       CASE WHEN ending != 'missing_answer' THEN top_class END AS segment,
       CASE WHEN ending != 'missing_answer' THEN top_count / n_train END AS confidence,
       coalesce(ending != 'missing_answer' AND 100 * top_count < 57 * n_train, false) AS low_confidence,
       top_count, n_train
FROM numbered LEFT JOIN ends USING (walker)
