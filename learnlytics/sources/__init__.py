"""Readers and writers: platform tables, exports and imports."""
