"""Readers for landed tables and raw source formats, lineage stamping and storage."""
