"""Readers and storage for flight data."""
