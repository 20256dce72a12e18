"""Readers and writers: raw daily lines, hall catalog, memos and sinks."""
