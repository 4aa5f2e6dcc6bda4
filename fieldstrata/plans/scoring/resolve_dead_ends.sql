SELECT respondent_id, form_id, tree, node_id, variable, level AS answer,
       if(code = 2, 'absent_level', 'unknown_level') AS cause, segment, confidence
FROM routed LEFT JOIN split_levels USING (file_id, node_id, level) WHERE status = 'dead_end'
