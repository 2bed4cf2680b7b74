"""Scheduled batch jobs. Each takes directories and dates, writes its outputs and returns them keyed by name."""
