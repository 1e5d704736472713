"""Fitting, tuning and selecting regression models, one per score.

Essays stay on the executors. Spark aggregates them into summary statistics whose size depends
only on the number of features, and the model weights are computed from those statistics.
"""
