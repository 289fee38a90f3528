"""DataFrame-to-DataFrame building blocks for the jobs in ``sylvan.plans``."""
