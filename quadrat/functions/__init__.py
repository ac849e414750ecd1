"""Column expressions: parsing, geometry, grids, timestamp arithmetic and statistics."""
