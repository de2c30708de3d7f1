"""Query plan utilities for handling data skew, large models and executor loss."""
