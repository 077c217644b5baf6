"""Exact (non-approximate) reports on sessions, users, activities and journeys."""
