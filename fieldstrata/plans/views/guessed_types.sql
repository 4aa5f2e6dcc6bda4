SELECT form_id, version_name, variable,
       count(value_text) + count(value_number) AS n_answered,
       count(DISTINCT value_text) + count(DISTINCT value_number) AS n_distinct,
       CASE WHEN n_answered = 0 THEN 'text'
            WHEN count(*) FILTER (number = floor(number)) = n_answered THEN 'integer'
            WHEN count(number) = n_answered THEN 'decimal'
            WHEN n_distinct <= 50 THEN 'select_one' ELSE 'text' END AS question_type
FROM (SELECT *,
             coalesce(value_number, try_cast(regexp_extract(value_text, '^-?\d+(\.\d+)?$') AS DOUBLE)) number
      FROM survey_values)
GROUP BY form_id, version_name, variable
