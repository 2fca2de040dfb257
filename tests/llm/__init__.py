"""Tests for the corpus operators. All texts, conversation turns and URLs are synthetic."""
