"""MLlib models. Each is saved after training and can be loaded for scoring without retraining."""
