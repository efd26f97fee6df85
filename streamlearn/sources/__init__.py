"""Readers and writers: corpus tables, dictionaries, envelopes, metric logs, model store."""
