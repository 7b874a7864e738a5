"""Structured Streaming jobs, their runner and the state they carry between micro-batches."""
