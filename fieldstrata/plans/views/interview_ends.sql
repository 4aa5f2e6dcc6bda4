-- Each interview walked down its tree by the answers recorded at the nodes.
WITH RECURSIVE recorded AS (
    SELECT respondent_id, form_id, tree, node_no AS node_id, arg_max_null(answer, answer_id) AS level,
           try_cast(regexp_extract(level, '^-?\d+(\.\d+)?$') AS DOUBLE) AS number,
           max(answered_at) AS answered_at
    FROM node_answers GROUP BY respondent_id, form_id, tree, node_no
),
visits AS (
    SELECT DISTINCT respondent_id, form_id, tree, 1::BIGINT AS node_id
    FROM recorded JOIN current_trees USING (form_id, tree)
    UNION ALL
    SELECT respondent_id, form_id, tree,
           CASE ncat WHEN -1 THEN 2 * node_id + (number >= split_index)::INTEGER
                     WHEN 1 THEN 2 * node_id + (number < split_index)::INTEGER
                     ELSE child_id END
    FROM visits JOIN current_nodes USING (form_id, tree, node_id)
    JOIN recorded USING (respondent_id, form_id, tree, node_id)
    LEFT JOIN split_levels USING (file_id, node_id, level)
),
ends AS (
    SELECT respondent_id, form_id, tree, node_id, variable, top_class,
           CASE WHEN variable IS NULL THEN 'leaf'
                WHEN ncat > 1 AND trim(level, ' ') != '' THEN 'dead_end' ELSE 'missing_answer' END AS ending,
           count(r.node_id) FILTER (variable IS NOT NULL) OVER interview AS n_on_path
    FROM visits JOIN current_nodes USING (form_id, tree, node_id)
    LEFT JOIN recorded r USING (respondent_id, form_id, tree, node_id)
    WINDOW interview AS (PARTITION BY respondent_id, form_id, tree)
    QUALIFY node_id = max(node_id) OVER interview
)
SELECT respondent_id, form_id, tree, node_id, coalesce(ending, 'no_model') AS status,
       CASE WHEN ending != 'missing_answer' THEN top_class END AS segment,
       CASE WHEN ending = 'missing_answer' THEN variable END AS next_variable,
       n_nodes, n_nodes - coalesce(n_on_path, 0) AS n_off_path, last_answered_at
FROM (SELECT respondent_id, form_id, tree, count(*) AS n_nodes, max(answered_at) AS last_answered_at
      FROM recorded GROUP BY ALL)
LEFT JOIN ends USING (respondent_id, form_id, tree)
