"""Readers: text lines, delimited files, JSON envelope files and relational tables."""
