"""Composed plans: the models, reports, audits and batch jobs."""
