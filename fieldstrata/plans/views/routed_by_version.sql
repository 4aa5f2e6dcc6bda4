-- All respondents, routed through every usable version of their form.
WITH walkers AS (
    SELECT r.*, v.version_name AS model_version, v.version_age, file_id
    FROM respondents r
    JOIN versions v ON v.form_id = r.form_id AND layout IN ('single', 'stratified')
    LEFT JOIN version_trees t
        ON t.form_id = r.form_id AND t.version_name = v.version_name AND tree IN ('single', strata)
)
SELECT * FROM ({walk})
