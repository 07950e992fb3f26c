"""Models trained on the logs and the skill graph, each evaluated on held-out data."""
