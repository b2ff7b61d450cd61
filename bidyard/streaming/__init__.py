"""Structured Streaming jobs over the listing feed. Results do not depend on micro-batch boundaries or restarts."""
