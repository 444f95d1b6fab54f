"""Structured Streaming jobs that update tables incrementally as files arrive.

Agencies correct reports weeks later, so no job sets a watermark or drops late data. Regardless of arrival order
and micro-batch boundaries, each job produces the same final table as a batch job over the same rows.
"""
