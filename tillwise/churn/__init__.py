"""Churn modelling: feature engineering, random forest training, evaluation and downstream uses of the scores."""
