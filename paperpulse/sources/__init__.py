"""Readers, parsers and writers for data sources and sinks."""
