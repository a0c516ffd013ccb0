WITH sessions AS (
  SELECT user_id, session_id, min(event_time) AS s, max(event_time) AS e
  FROM (SELECT * FROM shop_events UNION ALL SELECT * FROM shop_events_late)
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY user_id, session_id
), meetings AS (
  SELECT a.user_id, a.session_id, a.s, count(*) FILTER (WHERE b.s <= a.s AND b.e >= a.s) AS present
  FROM sessions a JOIN sessions b ON a.user_id = b.user_id AND b.s <= a.e AND b.e >= a.s
  GROUP BY a.user_id, a.session_id, a.s HAVING count(*) > 1
), peaks AS (
  SELECT user_id, count(*) AS overlapping_sessions, max(present) AS peak_sessions FROM meetings GROUP BY user_id
)
SELECT user_id, (SELECT count(*) FROM sessions t WHERE t.user_id = p.user_id) AS sessions, overlapping_sessions, peak_sessions,
  (SELECT min(m.s) FROM meetings m WHERE m.user_id = p.user_id AND m.present = p.peak_sessions) AS peak_time
FROM peaks p
