"""Churn model: feature engineering, data splitting, random forest training and evaluation."""
