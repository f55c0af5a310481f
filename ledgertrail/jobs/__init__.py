"""End-to-end batch jobs, from input to result table."""
