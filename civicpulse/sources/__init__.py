"""Scans of landed data, declared schemas, the shared folder, and sinks."""
