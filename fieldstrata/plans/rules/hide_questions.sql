WITH walkers AS (
    SELECT respondent_id, form_id, file_id, segment AS segment_before, {hidden_answers},
           list_sort(coalesce(map_keys(constants), [])) AS hidden_list
    FROM routed LEFT JOIN hidden_constants USING (form_id)
)
SELECT respondent_id, form_id, coalesce(array_to_string(hidden_list, ','), '') AS hidden,
       node_id, status, segment,
       (count(DISTINCT via_variable) FILTER (NOT list_contains(hidden_list, via_variable)))::INTEGER AS n_asked,
       segment IS DISTINCT FROM segment_before AS segment_changed
FROM ({walk}) LEFT JOIN paths USING (file_id, node_id) GROUP BY ALL
