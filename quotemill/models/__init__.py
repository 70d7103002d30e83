"""Machine learning models and iterative algorithms."""
