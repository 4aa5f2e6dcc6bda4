SELECT form_id, version_name, unnest(['2024-07-01_08-00-00', '2024-07-02_08-00-00']) AS run_stamp,
       n_rows, n_typed, unnest([0, n_low]) AS n_low_confidence, unnest([false, true]) AS is_current
FROM (
    SELECT r.form_id, r.version_name, count(*) AS n_rows, count(segment) AS n_typed,
           count(*) FILTER (low_confidence) AS n_low
    FROM respondents r
    LEFT JOIN routed_by_version v ON v.respondent_id = r.respondent_id AND model_version = r.version_name
    GROUP BY ALL
)
