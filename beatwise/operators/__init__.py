"""Scoring, batch and online k-means, diagnostic tables and settings checks."""
