"""Streaming jobs: running totals, exactly-once daily totals, landing, reports."""
