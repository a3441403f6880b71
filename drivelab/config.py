"""Study configuration."""

from __future__ import annotations

from dataclasses import dataclass, field

# Play types the main study removes before building drives.  The feed also
# spells "no_play" with an underscore; that spelling is deliberately kept.
DEFAULT_EXCLUDED_PLAY_TYPES = ("kickoff", "extra_point", "no play")

# Their counterparts in the college feed.
COLLEGE_EXCLUDED_PLAY_TYPES = ("Penalty", "Timeout", "End Period")

# The five big defensive plays that can put a drive in the big-play cohort.
TRIGGERS = ("interception", "fumble_lost", "fourth_down_failed", "safety", "blocked_kick")


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of the main study.

    seasons: seasons to read (inclusive range as a tuple of ints).
    half: value of ``game_half`` to keep.
    start_quarter: drives must begin in this quarter.
    margin: keep plays with ``abs(score_differential) < margin``.
    excluded_play_types: exact ``play_type`` values to drop.
    triggers: which big plays define the big-play cohort.
    lag_scope: ``"global"`` lets the previous play cross games and seasons;
        ``"game"`` restarts at each game.
    own_defense: count a big play only for the team whose defense made it, that
        is, if the offense was the defense on the previous play.
    """

    seasons: tuple[int, ...] = tuple(range(1999, 2020))
    half: str = "Half1"
    start_quarter: int = 1
    margin: int = 10
    excluded_play_types: tuple[str, ...] = DEFAULT_EXCLUDED_PLAY_TYPES
    triggers: tuple[str, ...] = field(default=TRIGGERS)
    lag_scope: str = "global"
    own_defense: bool = False

    def __post_init__(self):
        if self.lag_scope not in ("global", "game"):
            raise ValueError(f"lag_scope must be 'global' or 'game', not {self.lag_scope!r}")
        unknown = set(self.triggers) - set(TRIGGERS)
        if unknown:
            raise ValueError(f"unknown triggers: {sorted(unknown)}")
