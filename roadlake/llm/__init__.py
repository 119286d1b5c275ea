"""Preparation of text corpora for training language models: each module is one operator over a documents table."""
