-- All respondents, routed through the current trees.
WITH walkers AS (
    SELECT r.*, file_id FROM respondents r
    LEFT JOIN current_trees t ON t.form_id = r.form_id AND tree IN ('single', strata)
)
SELECT * FROM ({walk})
