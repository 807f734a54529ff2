"""Streaming jobs that update tables as readings and archives arrive."""
