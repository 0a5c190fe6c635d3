"""Column expressions for name matching, the level scale, and domain and overall scoring thresholds."""
