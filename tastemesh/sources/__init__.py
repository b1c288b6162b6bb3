"""Readers, writers and storage directory management."""
