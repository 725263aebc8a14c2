"""Machine learning for label and value imputation, profiling, forecasting and recommendations."""
