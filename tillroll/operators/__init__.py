"""DataFrame -> DataFrame operators over the feed and the wide table."""
