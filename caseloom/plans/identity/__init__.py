"""Entity resolution: identify contacts that refer to the same person."""
