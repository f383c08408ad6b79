"""DataFrame -> DataFrame building blocks. Each one is a declarative plan fragment; none collects data."""
