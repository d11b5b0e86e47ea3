"""Reading input tables and exported sheets, and storing results."""
