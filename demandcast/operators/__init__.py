"""DataFrame transformations. None of them write output."""
