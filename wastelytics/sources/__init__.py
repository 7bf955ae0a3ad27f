"""Typed scans of the domain tables and the file sinks."""
