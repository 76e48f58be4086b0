"""Structured Streaming jobs that update tables incrementally as files arrive.

None of them uses a watermark, since corrections to results arrive months late and must never be dropped.
Every batch is idempotent, so a job can be stopped at any time and restarted on the same target.
"""
