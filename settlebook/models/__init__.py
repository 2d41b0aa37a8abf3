"""ML jobs on accounting data: classification, match scoring, forecasting and anomaly detection."""
