SELECT * EXCLUDE (seq) FROM live
