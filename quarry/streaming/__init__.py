"""Incremental analyses over tables that arrive as appended files."""
