"""Jobs: each reads named tables from a folder and returns the DataFrame it computes."""
