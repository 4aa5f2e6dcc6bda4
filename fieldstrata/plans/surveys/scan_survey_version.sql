SELECT request, respondent_id, form_id, version_name, strata, age, hh_size, livelihood, has_phone
FROM respondents JOIN (
    SELECT 'latest' AS request, * FROM versions WHERE version_age = 1
    UNION ALL
    SELECT 'named', * FROM versions WHERE version_name = 'v9'
) USING (form_id, version_name)
WHERE has_survey
