"""The warehouse layers (raw, staging, star schema, reports) and the refresh that builds them."""
