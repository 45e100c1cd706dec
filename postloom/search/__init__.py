"""Saved search execution. All searches of the same kind are evaluated in a single pass."""
