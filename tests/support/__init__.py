"""Shared test data builders, comparison helpers and brute-force reference implementations."""
