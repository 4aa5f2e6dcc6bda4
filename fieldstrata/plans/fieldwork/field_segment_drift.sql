WITH field AS (
    SELECT form_id, date_trunc('month', created_at)::DATE AS month, segment, count(*) AS n
    FROM routed_live WHERE segment IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
),
survey AS (SELECT form_id, segment, count(*) AS n FROM routed WHERE segment IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT form_id, month, segment FROM field
    UNION
    SELECT form_id, month, survey.segment FROM field JOIN survey USING (form_id)
)
SELECT form_id, month, segment, coalesce(field.n, 0) AS n_field, coalesce(survey.n, 0) AS n_survey,
       n_field / sum(field.n) OVER own AS field_share, n_survey / sum(survey.n) OVER own AS survey_share,
       field_share / nullif(survey_share, 0) AS ratio
FROM grid LEFT JOIN field USING (form_id, month, segment) LEFT JOIN survey USING (form_id, segment)
WINDOW own AS (PARTITION BY form_id, month)
