"""Incremental application of chart deliveries with Structured Streaming."""
