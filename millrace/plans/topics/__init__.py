"""Jobs that slice, compact and archive raw topics, or read them as tables."""
