"""Complete jobs: each reads its tables from a data folder and returns a result DataFrame."""
