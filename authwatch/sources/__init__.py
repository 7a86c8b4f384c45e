"""Typed table scans and file sinks."""
