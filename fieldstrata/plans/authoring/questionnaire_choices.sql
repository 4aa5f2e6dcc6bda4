SELECT n.form_id, tree, n.node_id, choice, n.variable,
       if(trim(label_en, ' ') != '', label_en, choice) AS label, own.child_id AS next_node,
       bool_and(taken_id IS NULL OR taken_id IS NOT DISTINCT FROM earlier.child_id) AS available
FROM current_nodes n JOIN choices USING (form_id, variable)
JOIN paths p ON p.file_id = n.file_id AND p.node_id = n.node_id AND via_variable = n.variable
LEFT JOIN split_levels own ON own.file_id = n.file_id AND own.node_id = n.node_id AND own.level = choice
LEFT JOIN split_levels earlier
    ON earlier.file_id = n.file_id AND earlier.node_id = via_id AND earlier.level = choice
GROUP BY ALL
