-- The nodes of every readable tree file.
SELECT file_id, form_id, version_name, tree, ylevels, node.id AS node_id,
       nullif(node.var, '<leaf>') AS variable, node.ncat AS ncat, node."index" AS split_index,
       node.counts AS counts, (length(bin(node.id)) - 1)::INTEGER AS depth,
       list_sum(node.counts)::BIGINT AS n_train, list_max(node.counts) AS top_count,
       ylevels[list_position(node.counts, list_max(node.counts))] AS top_class
FROM (
    SELECT *, from_json(model -> 'ylevels', '["VARCHAR"]') AS ylevels,
           unnest(from_json(model -> 'nodes', '[{"id": "BIGINT", "var": "VARCHAR", "ncat": "INTEGER",
                                                 "index": "DOUBLE", "counts": ["BIGINT"]}]')) AS node
    FROM model_files
)
