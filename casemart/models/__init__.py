"""Fitted models: board effects, predictions at intake, volume forecasts and clusters."""
