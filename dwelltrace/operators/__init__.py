"""Core transformations: messages to events, and events to sessions, segments and timelines."""
