SELECT * EXCLUDE (is_updated) FROM late_reports WHERE NOT is_updated
