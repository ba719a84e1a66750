SELECT * EXCLUDE (is_updated, kind) FROM time_reports WHERE NOT is_updated AND kind = 'closing'
