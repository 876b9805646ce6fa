"""Structured Streaming jobs that incrementally update output tables.

The jobs never drop late data, so they do not use watermarks. Their results do not depend on arrival
order, batch boundaries or restarts.
"""
