SELECT form_id, id, seq, updated_at, created_by FROM first_load
ANTI JOIN (FROM cleaned_rows WHERE is_deleted AND received_at >= TIMESTAMP '2024-05-01 12:00:00')
    USING (form_id, id)
