"""Supervised learning and model analytics on Spark tables.

Models are fitted with distributed aggregation or sharded gradient descent,
and every result (parameters, predictions, metrics, leaderboards, search
trials, tracked series) is an ordinary DataFrame.
"""

__version__ = "0.1.0"
