"""Reading input tables and writing or reading back result files."""
