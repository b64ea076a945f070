"""Schemas, table readers, CSV readers and writers, output folders."""
