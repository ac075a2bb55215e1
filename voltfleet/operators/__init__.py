"""DataFrame operators over fleet telemetry, market prices and forecasts."""
