"""Shared test utilities: synthetic data lakes, reference implementations and comparison helpers."""
