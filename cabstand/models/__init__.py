"""Models trained on trips: duration, fare, solo probability, demand and anomaly detection."""
