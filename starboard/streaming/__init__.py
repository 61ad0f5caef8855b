"""Structured Streaming jobs for scheduled runs. Each processes the available data, checkpoints and stops."""
