"""Feature engineering, training and diagnostic reports for the sale-price model."""
