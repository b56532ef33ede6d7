"""TF-IDF features, cross-validation and classifiers."""
