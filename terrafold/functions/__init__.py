"""Column expressions: the map grid, projections, and parsers for paths and attributes."""
