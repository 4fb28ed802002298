"""Text corpus preparation for language model training. Nothing else in nightmart depends on it."""
