-- The respondents after their form's calculate and recode options, one option per step.
WITH RECURSIVE steps AS (
    SELECT form_id, src_question, string_split(formula, ' ') AS terms, recodes,
           row_number() OVER (PARTITION BY form_id ORDER BY row_id) - 1 AS n_applied
    FROM sound_options WHERE option_kind != 'hide'
),
applied AS (
    SELECT *, 0 AS n_applied FROM respondents
    UNION ALL
    SELECT * EXCLUDE (src_question, terms, recodes, numbers, a, b, result, code, pair, new_code) REPLACE (
        if(src_question = 'spend', result, spend) AS spend,
        if(src_question = 'savings', result, savings) AS savings,
        if(src_question = 'clinic_km', result, clinic_km) AS clinic_km,
        if(src_question = 'livelihood', new_code, livelihood) AS livelihood,
        if(src_question = 'education', new_code, education) AS education,
        if(src_question = 'water_source', new_code, water_source) AS water_source,
        n_applied + 1 AS n_applied)
    FROM (
        SELECT *,
               map(['age', 'hh_size', 'children', 'spend', 'savings', 'clinic_km'],
                   [age, hh_size, children, spend, savings, clinic_km]) AS numbers,
               coalesce(numbers[terms[1]], try_cast(terms[1] AS DOUBLE)) AS a,
               coalesce(numbers[terms[3]], try_cast(terms[3] AS DOUBLE)) AS b,
               CASE terms[2] WHEN '+' THEN a + b WHEN '-' THEN a - b WHEN '*' THEN a * b
                             ELSE a / nullif(b, 0) END AS result,
               CASE src_question WHEN 'livelihood' THEN livelihood WHEN 'education' THEN education
                                 ELSE water_source END AS code,
               list_filter(recodes, lambda entry: entry.old_code = code)[-1] AS pair,
               if(pair IS NULL, code, struct_extract(pair, 'new_code')) AS new_code
        FROM applied JOIN steps USING (form_id, n_applied)
    )
)
SELECT * REPLACE (nullif(spend, 'NaN'::DOUBLE) AS spend, nullif(savings, 'NaN'::DOUBLE) AS savings,
                  nullif(clinic_km, 'NaN'::DOUBLE) AS clinic_km)
FROM applied QUALIFY n_applied = max(n_applied) OVER (PARTITION BY respondent_id)
