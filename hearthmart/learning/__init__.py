"""Models trained on the data lake: prices, bedroom segments, market clusters, forecasts and anomalies."""
