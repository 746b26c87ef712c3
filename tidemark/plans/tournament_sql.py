"""Reference SQL of the tournament match sheet."""

TOURNAMENT_MATCH_SHEET_SQL = """
WITH sides AS (
  SELECT *, row_number() OVER (PARTITION BY match_no ORDER BY record_id) AS side
  FROM tournament_records WHERE record_type = 'match_details'
), named AS (
  SELECT s.*, c.name AS team FROM sides s
  LEFT JOIN tournament_records c ON c.record_id = s.team_id AND c.record_type = 'soccer_country'
)
SELECT m.record_id AS match_no, m.play_stage, m.play_date, m.decided_by, v.name AS venue_name, r.name AS referee_name,
       a.team AS team_1, b.team AS team_2, a.goal_score AS goals_1, b.goal_score AS goals_2,
       CASE WHEN a.win_lose = 'W' THEN a.team WHEN b.win_lose = 'W' THEN b.team END AS winner,
       (SELECT count(*) FROM tournament_records x WHERE x.record_type = 'player_booked' AND x.match_no = m.record_id)
         AS bookings,
       (SELECT count(*) FROM tournament_records x WHERE x.record_type = 'player_in_out' AND x.in_out = 'I'
          AND x.match_no = m.record_id) AS substitutions,
       (SELECT count(*) FROM tournament_records x WHERE x.record_type = 'penalty_shootout' AND x.match_no = m.record_id)
         AS shootout_kicks
FROM tournament_records m
LEFT JOIN tournament_records v ON v.record_id = m.venue_id AND v.record_type = 'soccer_venue'
LEFT JOIN tournament_records r ON r.record_id = m.referee_id AND r.record_type = 'referee_mast'
LEFT JOIN named a ON a.match_no = m.record_id AND a.side = 1
LEFT JOIN named b ON b.match_no = m.record_id AND b.side = 2
WHERE m.record_type = 'match_mast'
"""
