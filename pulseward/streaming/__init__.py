"""Structured Streaming jobs.

No job drops late data. Each keeps its checkpoint and tables under one folder, and resumes from there
after a restart with the same result as an uninterrupted run.
"""
