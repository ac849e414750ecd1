"""Models trained on trip data: demand centres, forecasts, ride durations and anomalies."""
