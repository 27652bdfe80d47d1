"""Preparing text, page and vector corpora for training language models."""
