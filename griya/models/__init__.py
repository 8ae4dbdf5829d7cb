"""Price and imputation models, including the stored price model and models trained on the tables."""
