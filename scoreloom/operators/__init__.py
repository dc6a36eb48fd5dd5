"""DataFrame transformations that implement flow steps, and their supporting utilities."""
