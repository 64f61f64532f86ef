"""Reports implemented as DataFrame transformations that work on both exports and live tables."""
