SELECT * FROM synced_twice
