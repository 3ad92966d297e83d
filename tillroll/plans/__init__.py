"""Runnable jobs: each reads the inputs from a data folder and returns a DataFrame."""
