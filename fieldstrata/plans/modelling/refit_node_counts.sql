WITH counted AS (
    SELECT *, coalesce(n, 0) AS new_count
    FROM (SELECT *, unnest(ylevels) AS segment, unnest(counts) AS old_count,
                 generate_subscripts(ylevels, 1) AS class_no FROM current_nodes)
    LEFT JOIN (SELECT file_id, via_id AS node_id, known_segment AS segment, count(*) AS n
               FROM routed JOIN paths USING (file_id, node_id) GROUP BY file_id, via_id, known_segment)
        USING (file_id, node_id, segment)
)
SELECT form_id, tree, node_id, segment, old_count, new_count, segment = top_class AS was_top,
       if(sum(new_count) OVER node = 0, was_top,
          row_number() OVER (node ORDER BY new_count DESC, class_no) = 1) AS is_top
FROM counted WINDOW node AS (PARTITION BY file_id, node_id)
