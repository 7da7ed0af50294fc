"""Datasets for the three report pages: platform health, seller distribution and the risk deep dive."""
