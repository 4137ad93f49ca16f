"""Structured Streaming forms of the status-log folds."""
