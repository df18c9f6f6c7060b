"""Streaming jobs: results kept current as rows arrive.

Each job reads a table as a stream, keeps per-key state in Spark's state
store (checkpointed, so a restart resumes without losing or repeating
rows), and merges every micro-batch's changed keys into a stored
``KeyedTable``.  Without a watermark nothing is ever dropped as late and
arrival order cannot change the result; passing ``late_days`` bounds the
state, accepting that rows later than that are ignored.
"""
