"""Column expressions for calendar arithmetic, type conversion, text and geospatial calculations."""
