"""Models trained on loans and ratings."""
