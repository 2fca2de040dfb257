"""Analysis of load run history."""
