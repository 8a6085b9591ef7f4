"""Statistical models of length of stay, billing and outcomes."""
