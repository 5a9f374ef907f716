"""Models trained on listings and reviews, each with an evaluation metric."""
