"""Generic DataFrame operators with no pool- or token-specific logic."""
