WITH walkers AS (
    SELECT r.*, place, coalesce(place, strata) AS strata_used, file_id
    FROM respondents r JOIN screened USING (respondent_id)
    LEFT JOIN current_trees t ON t.form_id = r.form_id AND tree IN ('single', coalesce(place, strata))
)
SELECT respondent_id, form_id, strata_used, if(place IS NULL, 'survey', 'screening') AS source,
       strata_used IS DISTINCT FROM strata AS overridden, tree, status, segment
FROM ({walk})
