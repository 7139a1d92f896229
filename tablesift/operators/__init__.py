"""Table-level operators.  Each takes DataFrames and returns DataFrames."""
