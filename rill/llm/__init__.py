"""Preparation of training text: filtering, deduplication, scanning, tokenizing and mixing."""
