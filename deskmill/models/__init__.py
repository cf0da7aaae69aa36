"""Pluggable chat models, their prompts, and text encoders."""
