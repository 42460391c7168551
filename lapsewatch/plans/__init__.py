"""End-to-end batch jobs that compose operators and write tables, model packages and reports."""
