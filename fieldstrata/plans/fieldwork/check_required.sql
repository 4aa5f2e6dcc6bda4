WITH filled AS (
    SELECT form_id, id, created_by, location, {hidden_answers}
    FROM live LEFT JOIN hidden_constants USING (form_id)
),
walkers AS (
    SELECT f.* REPLACE ({numbers_from_text}), to_json(f) AS texts, file_id FROM filled f
    JOIN current_trees t ON t.form_id = f.form_id AND tree IN ('single', location)
)
SELECT form_id, id, created_by, tree, node_id, variable, question_type,
       if((texts ->> variable) IS NULL, 'null', 'blank') AS problem
FROM ({walk}) JOIN questions USING (form_id, variable)
WHERE question_type IN ('integer', 'decimal', 'select_one', 'text')
  AND coalesce(trim(texts ->> variable, ' '), '') = ''
