"""Declared schemas, table readers, landed-file parsing and table sinks."""
