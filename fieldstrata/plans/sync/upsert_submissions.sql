WITH batch AS (
    SELECT * FROM valid_rows WHERE received_at >= TIMESTAMP '2024-05-01 12:00:00' AND NOT is_deleted
    QUALIFY row_number() OVER (PARTITION BY form_id, id ORDER BY seq DESC) = 1
)
SELECT form_id, id, b.seq, b.updated_at, b.age, b.livelihood, t.remarks, b.occupation,
       if(t.id IS NULL, 'inserted', 'updated') AS action
FROM batch b LEFT JOIN first_load t USING (form_id, id)
UNION ALL
SELECT form_id, id, seq, updated_at, age, livelihood, remarks, NULL, 'kept'
FROM first_load ANTI JOIN batch USING (form_id, id)
