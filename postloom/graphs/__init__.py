"""Iterative algorithms for the account and hashtag graphs."""
