"""Incremental forms of the batch jobs on Structured Streaming.

Each function reads new files from a folder as a stream, keeps its state in
a checkpoint folder, and writes to an exactly-once file sink, so a query can
be stopped and restarted at any point without losing or repeating rows.
``run_available`` processes everything available and stops.
"""

from earmark.streaming.runner import run_available

__all__ = ["run_available"]
