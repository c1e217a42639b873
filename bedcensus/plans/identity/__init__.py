"""Entity resolution: link IDs that refer to the same hospital."""
