"""Preparation of text corpora for model training: de-duplication, scans, mixing, tokens and search."""
