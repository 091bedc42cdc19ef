"""Monthly price/earnings valuations of stocks and indices, built and analysed on Spark."""

__version__ = "0.1.0"
