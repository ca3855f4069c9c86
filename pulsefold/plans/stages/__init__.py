"""Intermediate downsampling stages as tables, for tracing a published value back to its samples."""
