SELECT * REPLACE (
    speed_kmh::DOUBLE AS speed_kmh, battery_pct::DOUBLE AS battery_pct,
    odometer_km::DOUBLE AS odometer_km
)
FROM accepted_readings
