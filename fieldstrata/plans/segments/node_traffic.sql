WITH counted AS (
    SELECT n.form_id, n.tree, n.file_id, n.node_id, n.variable, count(respondent_id) AS n_reached,
           count(*) FILTER (r.node_id = n.node_id AND status = 'dead_end') AS n_dead_end,
           count(*) FILTER (r.node_id = n.node_id AND status = 'missing_answer') AS n_missing_answer
    FROM current_nodes n
    LEFT JOIN (FROM routed JOIN paths USING (file_id, node_id)) r
        ON r.file_id = n.file_id AND via_id = n.node_id
    GROUP BY n.form_id, n.tree, n.file_id, n.node_id, n.variable
)
SELECT c.form_id, c.tree, c.node_id, p.node_id AS parent_id, c.variable, c.n_reached, c.n_dead_end,
       c.n_missing_answer, c.n_reached / nullif(p.n_reached, 0) AS share_of_parent
FROM counted c LEFT JOIN counted p ON p.file_id = c.file_id AND p.node_id = c.node_id // 2
