WITH answers AS (
    SELECT form_id, variable, row_id IS NOT NULL AS is_configured, question_type,
           unnest(if(question_type = 'select_multiple',
                     list_distinct(regexp_extract_all(cell, '[^ ]+')), [cell])) AS choice
    FROM (FROM live UNPIVOT (cell FOR variable IN (
        location, age, hh_size, children, spend, savings, clinic_km,
        livelihood, education, water_source, has_phone, assets, occupation)))
    LEFT JOIN questions USING (form_id, variable) WHERE trim(cell, ' ') != ''
)
SELECT form_id, variable,
       CASE WHEN NOT is_configured THEN 'no_question'
            WHEN question_type = 'integer' AND choice !~ '^-?\d+(\.0+)?$' THEN 'not_integer'
            WHEN question_type = 'decimal' AND choice !~ '^-?\d+(\.\d+)?$' THEN 'not_number'
            WHEN question_type IN ('select_one', 'select_multiple') AND row_id IS NULL THEN 'not_a_choice'
       END AS rule,
       if(is_configured, choice, NULL) AS answer, count(*) AS n_submissions
FROM answers LEFT JOIN choices USING (form_id, variable, choice) WHERE rule IS NOT NULL GROUP BY ALL
