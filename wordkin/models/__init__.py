"""Models learned from posts and vocabularies."""
