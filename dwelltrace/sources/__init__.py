"""Data sources and interchange file formats for messages and events."""
