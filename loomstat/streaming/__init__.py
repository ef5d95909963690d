"""Structured Streaming versions of the playlist and survey loads."""
