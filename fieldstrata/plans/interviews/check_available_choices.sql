SELECT answer_id, respondent_id, a.form_id, a.tree, n.node_id, n.variable, answer, min(via_id) AS ruled_out_at
FROM node_answers a
JOIN current_nodes n ON n.form_id = a.form_id AND n.tree = a.tree AND n.node_id = node_no AND ncat > 1
JOIN paths p ON p.file_id = n.file_id AND p.node_id = node_no AND via_variable = n.variable
LEFT JOIN split_levels l ON l.file_id = n.file_id AND l.node_id = via_id AND level = answer
WHERE trim(answer, ' ') != '' AND via_id != node_no AND child_id IS DISTINCT FROM taken_id
GROUP BY ALL
