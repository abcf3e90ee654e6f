"""Labour-market reports. Each takes DataFrames and returns a DataFrame."""
