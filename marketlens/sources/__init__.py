"""Schemas, table readers, storage locations and keyed sinks."""
