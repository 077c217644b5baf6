"""Models trained on session data. Each is deterministic for the same input events."""
