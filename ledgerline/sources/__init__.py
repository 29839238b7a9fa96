"""Connectors: warehouse tables, the transaction topic and line archives, for reading and writing."""
