"""Readers and writers for sessions, uploads, exported tables and stored results."""
