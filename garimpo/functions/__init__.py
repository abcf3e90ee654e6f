"""Column functions for row-level transformations."""
