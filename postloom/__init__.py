"""Collect, clean, index and analyse streams of short social-media posts with Spark."""
