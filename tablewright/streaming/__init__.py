"""Structured Streaming versions of the batch jobs, for continuously arriving files.

Results do not depend on micro-batch boundaries, arrival order or restarts. Data can be arbitrarily late,
so there is no event-time watermark, which would drop late rows; state is kept on disk instead.
"""
