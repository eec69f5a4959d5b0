"""Readers and writers: declared schemas, role binding, row identity, CSV."""
