"""Where data comes from: input tables, the landing zone and file listings."""
