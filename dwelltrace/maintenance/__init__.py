"""Batch jobs that build, update, repair and archive the published tables."""
