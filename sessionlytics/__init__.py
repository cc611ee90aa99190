"""Web-session analytics on Spark DataFrames and Structured Streaming.

Reads nested session exports (JSON lines or Parquet) and produces visit and
visitor counts over Pacific local time, device and country breakdowns, visit
durations, page rankings, referral flows, and a live, watermarked
visits-per-minute count kept in a keyed serving table.
"""

__version__ = "0.1.0"
