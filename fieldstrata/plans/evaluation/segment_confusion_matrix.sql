SELECT *, n / sum(n) OVER (PARTITION BY form_id, tree, known_segment) AS share_of_known,
       n / sum(n) OVER (PARTITION BY form_id, tree, segment) AS share_of_assigned
FROM (SELECT form_id, tree, known_segment, coalesce(segment, 'unassigned') AS segment, count(*) AS n
      FROM routed WHERE known_segment IS NOT NULL AND status != 'no_model' GROUP BY ALL)
