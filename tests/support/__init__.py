"""Shared test helpers: assertions, brute-force reference implementations and synthetic tables."""
