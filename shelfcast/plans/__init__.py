"""Pipelines composed from the operators: modelling tables, forecasts, refreshes and the restartable full run."""
