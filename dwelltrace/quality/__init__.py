"""Data quality checks for published tables, producer payloads and message delivery."""
