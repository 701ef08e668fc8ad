"""Structured Streaming jobs. All jobs accept late data and resume from their checkpoints."""
