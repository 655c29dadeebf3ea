"""Trainable pipeline stages, implemented as ``pyspark.ml`` estimators and models.

They can be used standalone, chained in a ``Pipeline`` with each other and with built-in MLlib stages, tuned through
their params, and saved and loaded in MLlib's format. They operate on named columns rather than a feature vector.
"""
