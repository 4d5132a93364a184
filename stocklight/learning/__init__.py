"""ML models trained on order history, each evaluated against a baseline or summarized for planners."""
