"""Readers for the tape, its parameter tables and raw uploaded tape files."""
