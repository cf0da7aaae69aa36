"""DataFrame transformations. Functions named ``with_*`` add columns and preserve the existing ones."""
