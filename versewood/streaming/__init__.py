"""Streaming jobs. Each takes a stream and a :class:`Sink` and returns the running query.

When restarted with the same sink, a job resumes from its checkpoint with exactly-once semantics.
"""

from versewood.streaming.sinks import Sink

__all__ = ["Sink"]
