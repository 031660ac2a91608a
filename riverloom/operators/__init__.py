"""DataFrame-to-DataFrame transformations. Operators do not read or publish tables."""
