"""Models trained on warehouse data: segmentation, prediction, forecasting and anomaly detection."""
