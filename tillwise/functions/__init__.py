"""Shared column expressions for exact monetary arithmetic, dates and deterministic sampling."""
