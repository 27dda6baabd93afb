"""Data-quality reports on landed files, their values and the store."""
