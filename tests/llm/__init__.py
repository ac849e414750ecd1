"""Tests for the corpus operators. All text and PII in these tests is synthetic."""
