SELECT * FROM live
