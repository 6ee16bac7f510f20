"""Column expressions used across the jobs. They build Catalyst expressions only."""
