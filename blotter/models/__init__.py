"""Small statistical models: label classification, forecasting and location clustering."""
