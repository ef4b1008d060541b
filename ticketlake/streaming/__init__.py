"""The recurring sync as a Structured Streaming query over the landing area."""
