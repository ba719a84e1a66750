SELECT * EXCLUDE (is_updated) FROM time_reports WHERE is_updated
