"""Schema-agnostic operators for data cleaning, feature engineering, model training and evaluation."""
