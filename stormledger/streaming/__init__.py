"""Structured Streaming jobs for files and individual reports.

These jobs set no watermark because late data must still be processed: reports can arrive weeks
late and files years late.
"""
