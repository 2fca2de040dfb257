"""Detect inserts, updates and deletes between consecutive full snapshots of a table."""
