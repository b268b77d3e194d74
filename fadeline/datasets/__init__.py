"""Laboratory data layouts and the profiles that map each one to the unified schema."""
