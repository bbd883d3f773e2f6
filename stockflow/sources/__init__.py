"""Readers of landed raw tables and writers of published tables."""
