"""Streaming loads: files as they land, and notifications as they arrive."""
