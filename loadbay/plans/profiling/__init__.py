"""Data profiling for the fields of delivered extracts."""
