WITH people AS (
    SELECT respondent_id, form_id,
           nullif(list_distinct(regexp_extract_all(assets, '[^ ]+')), []) AS codes
    FROM respondents
)
SELECT respondent_id, choice, form_id, list_contains(codes, choice) AS selected,
       len(codes)::INTEGER AS n_codes,
       (len(codes) - count(*) FILTER (selected) OVER (PARTITION BY respondent_id))::INTEGER AS n_unknown
FROM people JOIN choices USING (form_id) WHERE variable = 'assets'
