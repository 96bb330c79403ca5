"""Fitted transformers and models: preprocessing, tree ensembles and baselines."""
