"""Structured Streaming jobs that keep stored tables up to date.

Store reports can arrive days late and be corrected weeks later, so these jobs use no watermarks and never
drop late data. Results are independent of arrival order, batch sizes and restarts.
"""
