"""Feature engineering: convert flights into model inputs and item baskets."""
