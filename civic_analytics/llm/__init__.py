"""Preparation of text for training language models: filtering, deduplication, scanning, packing."""
