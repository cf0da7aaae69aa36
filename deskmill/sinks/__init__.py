"""Writers for JSONL shards, Parquet outputs and incrementally updated tables."""
