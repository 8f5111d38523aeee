"""Jobs: the warehouse folder, batch loads, refreshes, rule runs and per-report entry points."""
