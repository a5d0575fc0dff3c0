"""Unit price models: feature engineering, training, comparison and persistence."""
