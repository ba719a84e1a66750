"""Structured Streaming jobs that incrementally update stored results as files arrive in the input tables.

Each job processes any new files and returns the stored result. When rerun with the same ``output_dir``,
it resumes without losing or double-counting rows. With an ``interval`` it runs continuously.
"""
