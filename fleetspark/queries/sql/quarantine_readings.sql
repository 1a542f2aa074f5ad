SELECT * FROM device_violations
