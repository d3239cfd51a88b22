"""DataFrame-to-DataFrame transformations of the sentiment workload."""
