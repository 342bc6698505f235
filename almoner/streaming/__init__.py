"""Streaming jobs. Each checkpoints to the warehouse and resumes without losing or duplicating input."""
