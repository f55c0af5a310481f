"""DataFrame transformations for tracing funds, and the distributed primitives they build on."""
