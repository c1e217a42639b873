"""Data quality audits for stored tables and pending feeds, and previews of what a load would change."""
