SELECT form_id, variable, value_text, value_number, count(*) AS n FROM survey_values
WHERE value_text IS NOT NULL OR value_number IS NOT NULL GROUP BY ALL
