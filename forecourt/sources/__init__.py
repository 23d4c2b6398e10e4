"""Table schemas, integrity specs and the readers and writers of the network's tables."""
