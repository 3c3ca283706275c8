"""DataFrame transformations for word, reach and follower graph analytics."""
