-- uses: incident_history
FROM incident_history
