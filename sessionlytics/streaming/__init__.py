"""Structured Streaming: topic sources, watermarked per-minute counts, the
count changelog, and the keyed serving table."""
