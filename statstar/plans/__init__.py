"""Runnable jobs, star reports, the validated load, the incremental merge and the command line."""
