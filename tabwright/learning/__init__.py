"""Folds, learners, cross-validation and scoring on top of MLlib."""
