"""Operators for preparing large text and chat corpora for model training."""
