SELECT form_id, model_version AS version_name, count(*) AS n_respondents, count(segment) AS n_typed,
       count(known_segment) AS n_labelled, count(*) FILTER (segment = known_segment) AS n_correct,
       n_correct / nullif(n_labelled, 0) AS accuracy,
       avg(n_questions) FILTER (segment IS NOT NULL) AS mean_questions,
       row_number() OVER (PARTITION BY form_id ORDER BY n_correct DESC, version_age) = 1 AS is_best
FROM routed_by_version
LEFT JOIN (SELECT file_id, node_id, count(DISTINCT via_variable) AS n_questions FROM paths GROUP BY ALL)
    USING (file_id, node_id)
GROUP BY form_id, model_version, version_age
