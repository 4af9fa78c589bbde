"""Readers for landed tables and landed files (text logs, CSV sensor maps, JSON registers)."""
