"""Runs over a tables folder: report functions and stored jobs."""
