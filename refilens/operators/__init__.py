"""DataFrame-to-DataFrame steps: linking, qualification, identity, metrics, ranking and quality."""
