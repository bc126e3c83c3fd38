"""Models trained on stored events, with their evaluation metrics."""
