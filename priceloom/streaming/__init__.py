"""Structured Streaming jobs that incrementally update tables and marts.

The jobs never drop late rows, and their results do not depend on micro-batch boundaries. Each
resumes from its checkpoint after a restart without data loss or duplicates.
"""
