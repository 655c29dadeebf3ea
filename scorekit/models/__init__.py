"""Iteratively trained models: imputers, the outlier detector and classifiers."""
