"""Historical trends across all stored weeks: capacity, ratings and reporting compliance."""
