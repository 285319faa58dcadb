"""Write, load and validate findings datasets stored as JSON."""
