SELECT * EXCLUDE (duration_min),
    EXISTS (FROM telemetry t WHERE t.scooter_id = w.scooter_id AND t.ts > w.ended_at) AS completed
FROM whole_trips w
