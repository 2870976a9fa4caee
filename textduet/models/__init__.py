"""Feature pipelines, word vectors, classifiers and hyperparameter tuning."""
