SELECT i.* EXCLUDE (next_variable, n_nodes, last_answered_at), r.segment AS survey_segment,
       i.segment = r.segment AS agrees
FROM interview_ends i LEFT JOIN routed r USING (respondent_id)
