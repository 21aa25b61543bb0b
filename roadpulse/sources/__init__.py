"""Readers for the traffic tables: archive pages, the landed feed and the
small dimension tables (accounts, rule tables)."""
