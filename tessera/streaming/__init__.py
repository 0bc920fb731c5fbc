"""Structured Streaming jobs (see :mod:`tessera.streaming.jobs`)."""

__all__ = [
]
