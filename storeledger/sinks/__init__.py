"""Sinks: topic publishing (and its Parquet-folder stand-in) and the daily-totals journal."""
