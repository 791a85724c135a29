"""Structured Streaming versions of the jobs. ``streaming.jobs`` runs them on directories of incoming log files."""
