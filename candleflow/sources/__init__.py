"""Readers and writers for the lake, staging and warehouse tables."""
