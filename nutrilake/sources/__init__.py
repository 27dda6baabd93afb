"""Readers and writers: landed files, the versioned store and document collections."""
