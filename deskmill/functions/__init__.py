"""Column expressions for text, JSON, comment threads, markdown and PII."""
