"""Statistical models of sellers and orders."""
