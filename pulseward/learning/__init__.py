"""Models and their distributed training and evaluation on Spark."""
