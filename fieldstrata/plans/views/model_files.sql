-- Every dataset file with its role and, if it is readable, its model.
SELECT * EXCLUDE (body, parsed),
       CASE WHEN tree IS NOT NULL
                 AND list_has_all(json_keys(parsed), ['ylevels', 'xlevels', 'csplit', 'nodes'])
            THEN parsed END AS model
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed,
           CASE WHEN ends_with(file_name, 'cart.json')
                     AND NOT contains(file_name, 'urban') AND NOT contains(file_name, 'rural') THEN 'single'
                WHEN ends_with(file_name, 'cart_urban.json') THEN 'urban'
                WHEN ends_with(file_name, 'cart_rural.json') THEN 'rural' END AS tree
    FROM dataset_files
)
