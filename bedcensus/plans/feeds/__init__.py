"""Parse raw feed text into typed rows, and export rows back to the feed format."""
