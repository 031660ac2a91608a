"""Column-level functions: geometry and units."""
