"""Writing and reading the day-partitioned trip table."""
