"""Models trained on the loan book: risk, forecasting, segmentation and anomaly detection."""
