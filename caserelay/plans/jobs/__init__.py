"""Background job records and the requests that act on them."""
