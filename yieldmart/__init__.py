"""A Spark warehouse of stablecoin pool yields, discounted for the risk of their reward tokens."""

__version__ = "0.1.0"
