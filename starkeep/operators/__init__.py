"""DataFrame transformations that work with any table spec and do not publish their results."""
