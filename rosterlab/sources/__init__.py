"""Feed readers and result storage."""
