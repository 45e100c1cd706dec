"""DataFrame transformations that convert statuses into raw rows, sentences and indexes."""
