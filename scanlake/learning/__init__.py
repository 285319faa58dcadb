"""Models trained with Spark ML. Each uses a holdout set so that it can be evaluated."""
