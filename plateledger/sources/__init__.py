"""Sources: stored tables, CSV capture folders, saved pages and the merged export."""
