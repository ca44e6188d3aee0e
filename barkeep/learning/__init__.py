"""MLlib models trained on price history and evaluated on a later holdout period."""
