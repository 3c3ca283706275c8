"""Scheduled batch jobs that maintain stored tables. All jobs are safe to rerun."""
