SELECT form_id, id, updated_at, form_version, tree, node_id, status, segment, confidence, low_confidence
FROM routed_live
