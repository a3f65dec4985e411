"""DataFrame transformations.

Keys are column names; values, timestamps and sort orders are SQL expressions. No operator depends
on physical row order. Stateless operators work directly on streams. Those that need other rows with
the same key work on batches, and ``millrace.streaming`` maintains their state across micro-batches.
"""
