"""Tests for the opsmart library."""
