"""Incremental maintenance of the current-version incident table, in batch and as a stream."""
