"""Reports on the feed, the posts and their vocabulary."""
