"""Models trained on warehouse data: delivery promises, reviews, demand and recommendations."""
