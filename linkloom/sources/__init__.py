"""File I/O for staging, the edge store, the audit trail and result tables."""
