"""Models trained on listings and reviews."""
