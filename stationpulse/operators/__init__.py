"""DataFrame -> DataFrame building blocks, grouped by theme."""
