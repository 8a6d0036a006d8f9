"""Sources: lesson tables, dump lines and queue messages."""
