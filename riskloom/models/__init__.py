"""Fraud, anomaly and account takeover models: training, scoring, persistence and explainability."""
