"""Runnable jobs: each reads a snapshot folder of tables and returns a DataFrame."""
