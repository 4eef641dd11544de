"""Model building blocks on Spark ML: splits, learners, metrics and exact nearest neighbours."""
