"""Plan execution utilities: checkpointing, caching and concurrent actions."""
