"""Machine learning models for tagging, name normalisation, forecasting, topics and entity embeddings."""
