"""Batch jobs: each reads its sources, applies operators, writes the result and reports what it did."""
