WITH before AS (SELECT * EXCLUDE (seq) FROM synced_twice), after AS (SELECT * EXCLUDE (seq) FROM live)
SELECT form_id, id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'replaced' END AS repair,
       o.updated_at AS old_updated_at, n.updated_at AS new_updated_at
FROM (FROM before EXCEPT FROM after) o FULL JOIN (FROM after EXCEPT FROM before) n USING (form_id, id)
