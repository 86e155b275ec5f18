"""Table-level entry points: each takes a session and the input tables' folder."""
