"""Readers: the topic, the typed archive, raw requests, logs and attribute tables."""
