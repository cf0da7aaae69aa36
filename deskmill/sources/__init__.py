"""Readers for tables, directory trees of small files and JSONL shards."""
