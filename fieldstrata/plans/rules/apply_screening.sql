SELECT respondent_id, form_id, screening_id, outcome, outcome IN ('no_rule', 'passed') AS eligible
FROM respondents JOIN screened USING (respondent_id)
