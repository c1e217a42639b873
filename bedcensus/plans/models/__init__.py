"""Models trained on warehouse data: imputation, forecasting, rating prediction and peer clustering."""
