"""Structured Streaming jobs that incrementally update tables as source rows arrive.

Each job takes raw input streams and a directory, and returns the running query. The directory holds the job's
tables and its checkpoint, so a restarted job resumes where it stopped. Late data is never dropped, so there
are no watermarks. Each micro-batch shuffles only the stored rows that share a key with it.
"""
