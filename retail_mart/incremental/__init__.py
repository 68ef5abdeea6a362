"""Jobs that apply the order change feed to stored tables without a full refresh."""
