"""Models trained on baskets and projects, each with a holdout evaluation."""
