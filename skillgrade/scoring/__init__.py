"""Compute levels from ratings: catalog lookups, load validation and the two scoring profiles."""
