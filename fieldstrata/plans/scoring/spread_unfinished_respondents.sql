WITH RECURSIVE given AS MATERIALIZED (
    SELECT respondent_id, file_id, v.variable, value_number, value_text AS level
    FROM routed JOIN survey_values v USING (respondent_id) WHERE status IN ('missing_answer', 'dead_end')
),
branches AS (
    SELECT file_id, node_id // 2 AS node_id, node_id AS branch_id,
           n_train / sum(n_train) OVER (PARTITION BY file_id, node_id // 2) AS part
    FROM nodes
),
-- For each of these respondents, the part of a node's weight that goes on to each child.
flows AS MATERIALIZED (
    SELECT respondent_id, node_id, branch_id,
           CASE ncat WHEN -1 THEN 2 * node_id + (value_number >= split_index)::INTEGER
                     WHEN 1 THEN 2 * node_id + (value_number < split_index)::INTEGER
                     ELSE child_id END AS chosen_id,
           if(chosen_id IS NULL, part, (chosen_id = branch_id)::DOUBLE) AS flow
    FROM given JOIN nodes USING (file_id, variable) JOIN branches USING (file_id, node_id)
    LEFT JOIN split_levels USING (file_id, node_id, level)
),
weights AS (
    SELECT DISTINCT respondent_id, file_id, 1::BIGINT AS node_id, 1::DOUBLE AS weight FROM given
    UNION ALL
    SELECT respondent_id, file_id, branch_id, weight * flow
    FROM weights JOIN flows USING (respondent_id, node_id) WHERE flow > 0
)
SELECT respondent_id, segment, form_id, tree, sum(weight * n / n_train) AS probability, count(*) AS n_leaves
FROM weights
JOIN (SELECT *, unnest(ylevels) AS segment, unnest(counts) AS n FROM nodes) USING (file_id, node_id)
WHERE variable IS NULL GROUP BY ALL
