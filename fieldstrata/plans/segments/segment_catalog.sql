SELECT form_id, tree, segment, position::INTEGER AS position,
       (SELECT count(*) FROM nodes n
        WHERE n.file_id = c.file_id AND n.variable IS NULL AND n.top_class = c.segment) AS n_leaves,
       (SELECT count(*) FROM routed r WHERE r.file_id = c.file_id AND r.segment = c.segment) AS n_respondents
FROM (SELECT *, unnest(ylevels) AS segment, generate_subscripts(ylevels, 1) AS position
      FROM current_nodes WHERE node_id = 1) c
