"""Warehouse write operations: setup, daily loads, corrections and repairs."""
