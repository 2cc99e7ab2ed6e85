"""Structured Streaming versions of the jobs: the run history read as a file stream."""
