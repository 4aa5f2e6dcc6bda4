-- The live submissions, routed through the current trees.
WITH walkers AS (
    SELECT l.* REPLACE ({numbers_from_text}), file_id FROM live l
    LEFT JOIN current_trees t ON t.form_id = l.form_id AND tree IN ('single', location)
)
SELECT * FROM ({walk})
