"""drivelab: play-by-play drive analytics on Spark DataFrames.

The library turns ordered play-by-play rows into drives, flags drives that
follow a big defensive play (interception, lost fumble, failed fourth down,
safety, blocked kick) and compares how those drives end with all others.
Every step is a DataFrame transformation built from Spark's own functions.
"""

__all__ = ["StudyConfig"]

from drivelab.config import StudyConfig
