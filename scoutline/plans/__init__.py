"""Runnable jobs: each reads the stored tables under a data folder and returns
its result as a DataFrame (some also write tables to the shared folder)."""
