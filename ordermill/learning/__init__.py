"""Machine learning models trained on the shop's historical data and evaluated on holdout data."""
