"""gambit: live chess feed analytics on Spark.

Turns ordered JSON messages captured from a live game stream into a history of
moves attributed to their game, colour and player, and derives per-player and
per-game statistics, searchable game summaries, per-game archives and batch
reports, in batch and in Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
