"""Estimators trained with Spark jobs, and the models they produce."""
