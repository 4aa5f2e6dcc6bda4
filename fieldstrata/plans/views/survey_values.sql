-- One row per respondent and survey variable; both values are null where the answer is missing.
SELECT respondent_id, form_id, version_name, variable,
       CASE WHEN trim(word, ' ') != '' THEN word END AS value_text,
       nullif(number, 'NaN'::DOUBLE) AS value_number
FROM (
    SELECT *, unnest(['age', 'hh_size', 'children', 'spend', 'savings', 'clinic_km']) AS variable,
           unnest([age, hh_size, children, spend, savings, clinic_km]) AS number
    FROM respondents
    UNION ALL BY NAME
    SELECT *,
           unnest(['livelihood', 'education', 'water_source', 'has_phone', 'assets', 'occupation']) variable,
           unnest([livelihood, education, water_source, has_phone::VARCHAR, assets, occupation]) AS word
    FROM respondents
)
