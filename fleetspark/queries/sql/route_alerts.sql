FROM routed_alerts
