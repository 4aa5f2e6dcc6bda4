SELECT form_id, tree, file_id FROM version_trees WHERE version_age = 1
