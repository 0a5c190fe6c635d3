"""Skew-resistant DataFrame operators that stay distributed when a hot key holds most of the rows."""
