"""Reusable DataFrame operators that Spark lacks as single built-ins."""
