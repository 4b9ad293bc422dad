"""A small feed with its expected attribution, statistics and summary.

The game ids, players and moves are made up for the tests.
"""

GOLDEN_FEED = [
    '{"fen":"f","lm":"a7a6","wc":50,"bc":50}',
    '{"fen":"f","lm":"h2h3","wc":49,"bc":50}',
    '{"id":"gameA001","players":{"white":{"user":{"name":"alice"},"rating":2500},"black":{"user":{"name":"bob"},"rating":2400}},"status":{"name":"started"}}',
    '{"fen":"f","wc":180,"bc":180}',
    '{"fen":"f","lm":"e2e4","wc":180,"bc":180}',
    '{"fen":"f","lm":"e7e5","wc":180,"bc":178}',
    '{"fen":"f","lm":"d1h5","wc":171,"bc":178}',
    '{"id":"gameA001","status":{"name":"resign"},"winner":"white"}',
    '{"id":"gameB002","players":{"white":{"user":{"name":"bob"},"rating":2395},"black":{"user":{"name":"carol"},"rating":2300}},"status":{"name":"started"},"wc":60,"bc":60}',
    '{"fen":"f","lm":"d2d4","wc":62,"bc":60}',
    '{"fen":"f","lm":"d7d5","wc":62,"bc":61}',
    '{"id":"gameB002","status":{"name":"draw"}}',
    '{"id":"gameC003","status":{"name":"started"}}',
    '{"id":"gameD004","players":{"white":{"user":{"name":"carol"},"rating":2305},"black":{"user":{"name":"alice"},"rating":2510}},"status":{"name":"started"}}',
    '{"fen":"f","lm":"c2c4","wc":3600,"bc":3600}',
    '{"fen":"f","lm":"g8f6","wc":500,"bc":695}',
    '{"id":"gameD004","status":{"name":"outoftime"},"winner":"black"}',
    '{"error":"x"}',
]

# (seq, game_id, color, player, rating, last_move) of the move rows.
GOLDEN_MOVES = [
    (1, None, "black", None, None, "a7a6"),
    (2, None, "white", None, None, "h2h3"),
    (5, "gameA001", "white", "alice", 2500, "e2e4"),
    (6, "gameA001", "black", "bob", 2400, "e7e5"),
    (7, "gameA001", "white", "alice", 2500, "d1h5"),
    (10, "gameB002", "white", "bob", 2395, "d2d4"),
    (11, "gameB002", "black", "carol", 2300, "d7d5"),
    (15, "gameD004", "white", "carol", 2305, "c2c4"),
    (16, "gameD004", "black", "alice", 2510, "g8f6"),
]

# player, num_games, total_moves, avg_wc, avg_bc, wins
GOLDEN_PLAYER_STATS = [
    ("alice", 2, 3, 283.6667, 351.0, 0),
    ("bob", 2, 2, 121.0, 119.0, 0),
    ("carol", 2, 2, 1831.0, 1830.5, 0),
]

GOLDEN_GAME_STATS = [
    ("gameA001", 3, "resign", "white"),
    ("gameB002", 2, "draw", None),
    ("gameC003", 0, "started", None),
    ("gameD004", 2, "outoftime", "black"),
]

GOLDEN_SUMMARY = [
    ("gameA001", "alice", "bob", 3, "resign", "⚪ alice", "00:11"),
    ("gameB002", "bob", "carol", 2, "draw", "—", "00:00"),
    ("gameD004", "carol", "alice", 2, "outoftime", "⚫ alice", "100:05"),
]
