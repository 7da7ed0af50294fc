"""Analyses built on the data model: tier calibration, tier trends and risk exposure."""
