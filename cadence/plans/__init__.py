"""Runnable jobs: each reads the stored tables under a root folder and
returns the result DataFrame (and, for writing jobs, updates the stores)."""
