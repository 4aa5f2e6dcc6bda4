-- Each node with every node on the way to it, itself included, and the child taken there.
SELECT n.file_id, n.node_id, a.node_id AS via_id, a.depth AS via_depth, a.variable AS via_variable,
       a.top_class AS via_class, a.ncat AS via_ncat, a.split_index AS via_index,
       CASE WHEN a.depth < n.depth THEN n.node_id >> (n.depth - a.depth - 1) END AS taken_id
FROM (SELECT *, unnest(range(depth + 1)) AS up FROM nodes) n
JOIN nodes a ON a.file_id = n.file_id AND a.node_id = n.node_id >> up
