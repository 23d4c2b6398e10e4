"""Reports and marts over the network's tables."""
