"""Distributed training of multiple logistic regression models in shared passes over the data."""
