SELECT * EXCLUDE (is_updated) FROM late_reports WHERE is_updated
