SELECT * EXCLUDE (received_at, is_deleted) FROM states WHERE NOT is_deleted
