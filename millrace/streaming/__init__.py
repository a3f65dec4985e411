"""Streaming execution of operators, with checkpointing and state persisted across batches."""
