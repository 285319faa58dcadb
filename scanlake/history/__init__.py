"""Issue history: track when issues open, move, get fixed and reopen."""
