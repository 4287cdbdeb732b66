"""Feature engineering and demand forecasting for large panels of daily sales, on Spark."""

from shelfcast.settings import Boosting, Settings

__all__ = ["Boosting", "Settings"]
