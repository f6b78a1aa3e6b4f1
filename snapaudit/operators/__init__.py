"""DataFrame-to-DataFrame operators of the change audit."""
