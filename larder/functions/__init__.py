"""Column-level building blocks: durations, text matching, difficulty, JSON lines."""
