WITH admitted AS (
    SELECT * REPLACE ({hidden_answers}), coalesce(place, strata) AS strata_used
    FROM derived JOIN screened USING (respondent_id) LEFT JOIN hidden_constants USING (form_id)
    WHERE outcome IN ('no_rule', 'passed')
),
walkers AS (
    SELECT a.*, file_id FROM admitted a
    LEFT JOIN current_trees t ON t.form_id = a.form_id AND tree IN ('single', strata_used)
)
SELECT respondent_id, w.form_id, strata_used, tree, node_id, status, segment, confidence, low_confidence,
       coalesce(english, segment) AS segment_label
FROM ({walk}) w LEFT JOIN code_labels l ON l.form_id = w.form_id AND subject = 'segment' AND code = segment
UNION ALL BY NAME
SELECT respondent_id, form_id, 'screened_out' AS status, false AS low_confidence
FROM respondents ANTI JOIN admitted USING (respondent_id)
