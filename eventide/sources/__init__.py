"""Readers: landed tables, message logs, text files and cell stores."""
