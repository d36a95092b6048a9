"""Readers for landed vendor files and warehouse tables."""
