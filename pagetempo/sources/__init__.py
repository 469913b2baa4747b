"""Readers for the event export and site configuration, and table writers."""
