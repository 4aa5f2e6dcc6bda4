WITH people AS (
    SELECT * REPLACE (nullif(spend, 'NaN'::DOUBLE) AS spend, nullif(savings, 'NaN'::DOUBLE) AS savings,
                      nullif(clinic_km, 'NaN'::DOUBLE) AS clinic_km),
           coalesce(list_filter(in_trees, lambda name: NOT list_contains(asked, name)), []) AS skipped
    FROM routed
    LEFT JOIN (SELECT file_id, node_id, list(via_variable) AS asked FROM paths GROUP BY ALL)
        USING (file_id, node_id)
    LEFT JOIN (SELECT form_id, list(DISTINCT variable) AS in_trees FROM current_nodes GROUP BY ALL)
        USING (form_id)
)
SELECT respondent_id, form_id,
       if('age' IN skipped, NULL, age) AS age,
       if('hh_size' IN skipped, NULL, hh_size) AS hh_size,
       if('children' IN skipped, NULL, children) AS children,
       if('spend' IN skipped, NULL, spend) AS spend,
       if('savings' IN skipped, NULL, savings) AS savings,
       if('clinic_km' IN skipped, NULL, clinic_km) AS clinic_km,
       if('livelihood' IN skipped, NULL, livelihood) AS livelihood,
       if('education' IN skipped, NULL, education) AS education,
       if('water_source' IN skipped, NULL, water_source) AS water_source,
       if('has_phone' IN skipped, NULL, has_phone) AS has_phone,
       coalesce(array_to_string(
           list_sort(list_filter(skipped, lambda name: (to_json(p) ->> name) IS NOT NULL)), ','), '') cleared
FROM people p
