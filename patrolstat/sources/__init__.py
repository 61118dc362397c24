"""Readers and writers: project tables, CSV trees, report text, document
collections and raw delivered lines."""
