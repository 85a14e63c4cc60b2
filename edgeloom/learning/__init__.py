"""Graph machine learning models, fitted with MLlib on features from joins and aggregations."""
