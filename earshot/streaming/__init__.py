"""Structured Streaming jobs. Each publishes a table and resumes from its checkpoint on restart."""
