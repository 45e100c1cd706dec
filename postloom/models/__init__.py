"""Models trained on posts."""
