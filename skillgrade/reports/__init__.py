"""Reports on the published levels and their underlying ratings."""
