"""Readers and writers: text files, sharded tables, versioned tables and document stores."""
