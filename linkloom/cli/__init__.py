"""Command-line interface for running jobs on a bucket and queries on a folder of tables."""
