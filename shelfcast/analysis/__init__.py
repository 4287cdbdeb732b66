"""Reports on input data quality, demand, features and forecast accuracy."""
