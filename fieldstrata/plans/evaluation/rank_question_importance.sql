WITH asked AS (
    SELECT respondent_id, form_id, via_variable AS variable, segment, known_segment,
           arg_min(via_class, via_depth) AS instead
    FROM routed JOIN paths USING (file_id, node_id) WHERE segment IS NOT NULL GROUP BY ALL
)
SELECT form_id, variable, count(respondent_id) AS n_asked, count(*) FILTER (segment != instead) AS n_changed,
       count(*) FILTER (segment = known_segment) - count(*) FILTER (instead = known_segment) n_correct_lost,
       (row_number() OVER (PARTITION BY form_id ORDER BY n_changed DESC, variable))::INTEGER AS position
FROM (SELECT DISTINCT form_id, variable FROM current_nodes WHERE variable IS NOT NULL)
LEFT JOIN asked USING (form_id, variable) GROUP BY form_id, variable
