"""The token rating model and the analyses that evaluate or extend it."""
