"""Opening-hours and review analytics for business listings, on PySpark."""
