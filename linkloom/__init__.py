"""Ingest vendor identity files into an audited edge store and analyse the resulting identity graph."""

__version__ = "0.1.0"
