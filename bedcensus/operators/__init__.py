"""DataFrame operators shared across jobs. They take column names and work on any keyed table."""
