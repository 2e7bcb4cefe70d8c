"""Column expressions, and the array routines that graph operators run inside tasks."""
