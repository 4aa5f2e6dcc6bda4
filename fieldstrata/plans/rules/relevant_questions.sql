SELECT respondent_id, via_depth + 1 AS step, form_id, tree, via_id AS node_id, via_variable AS variable,
       row_number() OVER (PARTITION BY respondent_id, via_variable ORDER BY via_depth) > 1 AS is_repeat
FROM routed JOIN paths USING (file_id, node_id) WHERE via_variable IS NOT NULL
