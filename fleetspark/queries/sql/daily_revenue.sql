SELECT * FROM booked_revenue
