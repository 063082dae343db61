"""Structured Streaming jobs over the transaction log as it arrives."""
