"""Jobs that fit models to the recordings."""
