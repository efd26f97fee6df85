"""Whole jobs over stored tables: each takes a session and a data folder."""
