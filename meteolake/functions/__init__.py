"""Column expressions: number and time parsing, station keys, rounding, geometry, heat index."""
