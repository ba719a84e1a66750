SELECT business_id, name, city, state, postal_code, is_open, hours, changed_at FROM current_businesses
