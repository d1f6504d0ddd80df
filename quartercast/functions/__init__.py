"""Column expressions for date arithmetic, forecast formulas and CSV parsing."""
