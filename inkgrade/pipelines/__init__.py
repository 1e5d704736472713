"""Essay scoring with Spark ML: pipeline stages and hyperparameter tuning for any estimator."""
