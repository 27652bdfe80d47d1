"""Distributed operators over inventory tables and change batches."""
