"""DataFrame transformations that compute the metrics without persisting their results."""
