"""Shared column expressions for consistent handling of numbers, timestamps and text."""
