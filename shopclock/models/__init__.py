"""Models fitted to listings and reviews. Each takes and returns DataFrames."""
