"""Data sources and warehouse storage."""
