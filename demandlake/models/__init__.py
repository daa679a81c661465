"""MLlib models for demand forecasting, hour-of-sale classification and cabinet clustering."""
