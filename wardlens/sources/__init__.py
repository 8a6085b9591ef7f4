"""Readers for exports and feeds, and storage for result tables."""
