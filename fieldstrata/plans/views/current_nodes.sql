SELECT * FROM nodes SEMI JOIN current_trees USING (file_id)
