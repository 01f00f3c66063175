"""Readers and writers. All tables are read with an explicit schema, and all writes are idempotent."""
