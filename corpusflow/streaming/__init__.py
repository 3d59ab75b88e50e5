"""Streaming jobs that process available data, stop, and resume from a checkpoint on the next run.

Results do not depend on arrival order, duplicates, batch boundaries or restarts. Late data is
always accepted, so there are no watermarks. State is kept in tables rather than in the streaming
state store, where it would grow without bound.
"""
