"""Models trained on warehouse data: segments, categories, recommendations, repurchase, demand."""
