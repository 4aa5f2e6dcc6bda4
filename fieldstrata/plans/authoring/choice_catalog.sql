SELECT form_id, variable, choice,
       (row_number() OVER (PARTITION BY form_id, variable ORDER BY choice))::INTEGER AS position,
       n, n / n_answered AS share,
       EXISTS (FROM current_nodes t JOIN split_levels USING (file_id, node_id)
               WHERE t.form_id = c.form_id AND t.variable = c.variable AND level = choice) AS in_trees
FROM (
    SELECT form_id, variable, value_text AS choice, n_answered, count(*) AS n
    FROM template_variables JOIN guessed_types USING (form_id, version_name, variable)
    JOIN survey_values USING (form_id, version_name, variable)
    WHERE question_type = 'select_one' AND value_text IS NOT NULL GROUP BY ALL
) c
