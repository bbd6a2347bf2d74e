-- Player lines stored in several differing versions and the columns that differ.
WITH d AS (SELECT DISTINCT * FROM box_score_lines),
g AS (SELECT game_player_id, count(*) AS versions FROM d GROUP BY game_player_id HAVING count(*) >= 2),
cols AS (
    SELECT d.game_player_id, c.pos, c.name,
           count(DISTINCT c.val) AS n_values, count(c.val) AS n_nonnull, any_value(g.versions) AS versions
    FROM d JOIN g USING (game_player_id),
    LATERAL (SELECT * FROM (VALUES
        (1, 'game_id', d.game_id), (2, 'game', d.game), (3, 'round', CAST(d.round AS VARCHAR)),
        (4, 'phase', d.phase), (5, 'season_code', d.season_code), (6, 'player_id', d.player_id),
        (7, 'is_starter', CAST(d.is_starter AS VARCHAR)), (8, 'is_playing', CAST(d.is_playing AS VARCHAR)),
        (9, 'team_id', d.team_id), (10, 'dorsal', d.dorsal), (11, 'player', d.player), (12, 'minutes', d.minutes),
        (13, 'points', CAST(d.points AS VARCHAR)), (14, 'two_points_made', CAST(d.two_points_made AS VARCHAR)),
        (15, 'two_points_attempted', CAST(d.two_points_attempted AS VARCHAR)),
        (16, 'three_points_made', CAST(d.three_points_made AS VARCHAR)),
        (17, 'three_points_attempted', CAST(d.three_points_attempted AS VARCHAR)),
        (18, 'free_throws_made', CAST(d.free_throws_made AS VARCHAR)),
        (19, 'free_throws_attempted', CAST(d.free_throws_attempted AS VARCHAR)),
        (20, 'offensive_rebounds', CAST(d.offensive_rebounds AS VARCHAR)),
        (21, 'defensive_rebounds', CAST(d.defensive_rebounds AS VARCHAR)),
        (22, 'total_rebounds', CAST(d.total_rebounds AS VARCHAR)), (23, 'assists', CAST(d.assists AS VARCHAR)),
        (24, 'steals', CAST(d.steals AS VARCHAR)), (25, 'turnovers', CAST(d.turnovers AS VARCHAR)),
        (26, 'blocks_favour', CAST(d.blocks_favour AS VARCHAR)), (27, 'blocks_against', CAST(d.blocks_against AS VARCHAR)),
        (28, 'fouls_committed', CAST(d.fouls_committed AS VARCHAR)), (29, 'fouls_received', CAST(d.fouls_received AS VARCHAR)),
        (30, 'valuation', CAST(d.valuation AS VARCHAR)), (31, 'plus_minus', CAST(d.plus_minus AS VARCHAR))
    ) AS v(pos, name, val)) c
    GROUP BY d.game_player_id, c.pos, c.name
)
SELECT game_player_id, any_value(versions) AS versions,
       coalesce(list(name ORDER BY pos) FILTER (WHERE n_values > 1 OR (n_nonnull > 0 AND n_nonnull < versions)), []) AS differing_columns
FROM cols GROUP BY game_player_id
