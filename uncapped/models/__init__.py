"""Clustering and boosted tree models, trained and scored on Spark."""
