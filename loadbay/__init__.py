"""Check, load and reconcile the delimited extracts that feed a warehouse's staging area."""

__version__ = "0.2.0"
