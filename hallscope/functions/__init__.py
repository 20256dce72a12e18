"""Column expressions: number cleaning, calendar, odds, grape estimate and labels."""
