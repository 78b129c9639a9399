"""Dashboard tables for public digital services, computed as Spark jobs.

Subpackages: ``sources`` (scans, schemas, sinks), ``functions`` (column
expressions), ``operators`` (table operators), ``plans`` (one module per job
family) and ``streaming`` (Structured Streaming jobs).
"""
