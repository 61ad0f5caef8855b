"""Reusable, skew-safe DataFrame transformations. None sends all rows for a key to a single task."""
