-- Each qualifying play's five big-play flags.
SELECT play_key, season, game_id, play_seq, drive, after_interception, after_fumble_lost, after_fourth_down_failed,
  after_safety, after_blocked_kick
FROM _flagged_plays
