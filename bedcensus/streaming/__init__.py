"""Structured Streaming jobs that update the warehouse and live metrics as new files arrive."""
