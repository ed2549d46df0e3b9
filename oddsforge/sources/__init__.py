"""Readers and writers: the given tables, bronze files, the silver sink and gold tables."""
