"""Readers for account shards, key-list uploads and the user directory."""
