SELECT DISTINCT form_id, 'no_question' AS rule, variable, NULL::VARCHAR AS choice, 0::BIGINT AS n_rows
FROM current_nodes ANTI JOIN questions USING (form_id, variable) WHERE variable IS NOT NULL
UNION ALL
SELECT DISTINCT form_id, 'no_choice', variable, choice, 0
FROM (SELECT *, level AS choice FROM current_nodes JOIN split_levels USING (file_id, node_id))
ANTI JOIN choices USING (form_id, variable, choice)
UNION ALL
SELECT form_id, 'orphan_choice', variable, choice, count(*)
FROM config_choices ANTI JOIN questions USING (form_id, variable)
WHERE sheet = 'main' AND variable IS NOT NULL AND choice IS NOT NULL GROUP BY ALL
UNION ALL
SELECT form_id, 'orphan_option', variable, NULL, count(*)
FROM (SELECT form_id, config.src_question AS variable FROM config_options)
ANTI JOIN questions USING (form_id, variable) GROUP BY ALL
UNION ALL
SELECT form_id, 'duplicate_question', variable, NULL, count(*) FROM config_questions
WHERE sheet = 'main' AND variable IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT form_id, 'duplicate_choice', variable, choice, count(*) FROM config_choices
WHERE sheet = 'main' AND variable IS NOT NULL AND choice IS NOT NULL GROUP BY ALL HAVING count(*) > 1
