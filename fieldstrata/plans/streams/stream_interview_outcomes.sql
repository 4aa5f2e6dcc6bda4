SELECT * EXCLUDE (n_off_path) FROM interview_ends
