"""Pre-load validation of landed files."""
