"""Models trained on the ratings: imputation, forecasting, clustering and outlier detection."""
