"""Structured Streaming jobs over the transaction log, its CSV lines and the trip records."""
