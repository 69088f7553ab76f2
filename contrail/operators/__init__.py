"""Reusable DataFrame operators: cleaning, lookups, quality checks, sketches, rotations,
graph algorithms and models."""
