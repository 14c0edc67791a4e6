"""Structured Streaming jobs over landing folders; see ``jobs``."""
