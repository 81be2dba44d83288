"""Structured Streaming jobs that keep survey statistics current as readings and
sightings are entered, including readings that arrive long after their survey."""
