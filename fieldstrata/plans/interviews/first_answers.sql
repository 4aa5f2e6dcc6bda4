SELECT respondent_id, form_id, tree, variable, first(answer ORDER BY node_no, answer_id DESC) AS answer,
       min(node_no) AS node_id, count(DISTINCT answer_id) AS n_answers, count(DISTINCT answer) > 1 disagrees
FROM node_answers WHERE answer IS NOT NULL GROUP BY ALL
