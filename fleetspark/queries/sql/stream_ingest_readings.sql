SELECT * FROM new_device_readings
