SELECT * EXCLUDE (texts) FROM checked_records WHERE reason IS NOT NULL
