SELECT * FROM incident_view
