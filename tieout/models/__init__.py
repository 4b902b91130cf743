"""Models trained on trades before a cutoff date and evaluated on trades on or after it."""
