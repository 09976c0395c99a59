"""Sources and sinks: stored tables, the raw JSON Lines feed, CSV reports."""
