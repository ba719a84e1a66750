"""Column expressions for schedules, JSON text, UTC dates, user-entered names and coordinates."""
