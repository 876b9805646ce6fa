"""Jobs that write to a warehouse: loads, merges, replays, refreshes and the full batch pipeline."""
