"""Batch jobs. Each reads its inputs, runs operators, writes its results and reports its counts."""
