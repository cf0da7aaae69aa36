SELECT path, plain AS text FROM plain_parts WHERE part = 0
