WITH walkers AS (
    FROM respondents LEFT JOIN (
        SELECT form_id, arg_min(file_id, version_age) AS file_id,
               arg_min(version_name, version_age) AS model_version
        FROM version_trees WHERE tree = 'single' GROUP BY ALL
    ) USING (form_id)
)
SELECT respondent_id, form_id, model_version, node_id, status,
       if(status = 'leaf', segment, NULL) AS segment, if(status = 'leaf', confidence, NULL) AS confidence
FROM ({walk})
