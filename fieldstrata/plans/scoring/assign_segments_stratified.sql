SELECT respondent_id, form_id, tree, node_id, status,
       if(status = 'leaf', segment, NULL) AS segment, if(status = 'leaf', confidence, NULL) AS confidence
FROM routed
