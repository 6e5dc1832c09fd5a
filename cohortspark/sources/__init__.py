"""Source tables: declared schemas, readers and writers."""
