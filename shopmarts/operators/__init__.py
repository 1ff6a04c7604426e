"""Reusable DataFrame operators: quality checks, change application, ranking, sessions."""
