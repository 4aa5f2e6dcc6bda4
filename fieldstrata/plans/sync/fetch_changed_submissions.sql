SELECT form_id, id, is_deleted, seq, form_version, updated_at, created_by, location, age, remarks
FROM states WHERE is_deleted OR updated_at >= DATE '2024-06-10'
