"""Load delivered files into the warehouse."""
