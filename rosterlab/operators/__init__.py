"""DataFrame transformations that are independent of where the input data is stored."""
