"""Structured Streaming jobs that incrementally update tables as files arrive.

Records may arrive arbitrarily late, so these jobs do not use watermarks. Results are independent of
arrival order, batch boundaries and restarts.
"""
