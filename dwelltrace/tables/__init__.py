"""The published Parquet tables and the logic that merges new events into them."""
