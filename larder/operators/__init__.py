"""Table-level operators on recipe DataFrames."""
