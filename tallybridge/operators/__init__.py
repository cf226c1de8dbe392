"""DataFrame transformations that make up the conversion pipeline."""
