"""Models fitted to tick data for anomaly detection, forecasting and symbol clustering."""
