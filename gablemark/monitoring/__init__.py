"""Service and model monitoring: usage, latency, drift, training runs and releases."""
