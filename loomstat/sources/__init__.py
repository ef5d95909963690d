"""Readers of landed inputs (explicit schemas) and file sinks."""
