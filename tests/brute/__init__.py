"""Brute-force reference implementations of the queries, in plain Python and independent of the library."""
