"""Models trained on the product catalogue for imputation, validation and forecasting."""
