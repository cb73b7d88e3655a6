"""Column expressions shared by the jobs: time arithmetic, parsing, text."""
