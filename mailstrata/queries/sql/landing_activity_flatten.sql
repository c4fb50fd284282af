SELECT * FROM landed_activity
