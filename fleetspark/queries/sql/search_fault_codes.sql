SELECT row_number() OVER (ORDER BY "timestamp" DESC, event_id, scooter_id, fault_code) AS hit_no,
    "timestamp" AS ts, event_id, scooter_id, fault_code
FROM alert_docs WHERE anomaly_type = 'motor_fault' AND starts_with(fault_code, 'ERR_5')
