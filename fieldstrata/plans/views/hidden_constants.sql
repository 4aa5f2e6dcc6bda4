-- Per form, a map from each hidden question to its constant.
SELECT form_id, map(list(src_question), list(constant)) AS constants
FROM (SELECT form_id, src_question, arg_max(constant, row_id) AS constant
      FROM sound_options WHERE option_kind = 'hide' GROUP BY ALL)
GROUP BY ALL
