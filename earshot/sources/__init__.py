"""Data sources: tables with explicit schemas, file streams, replays and a synthetic feed."""
