-- uses: check_row_counts
-- uses: check_key_nulls
-- uses: check_spend_anomaly
-- uses: check_reconciliation_flags
-- The checks whose value and threshold are counts, as text.
SELECT client_id, check_name, severity, value::VARCHAR AS value, threshold::VARCHAR AS threshold,
    passed
FROM (
    FROM check_row_counts UNION ALL BY NAME FROM check_key_nulls
    UNION ALL BY NAME FROM check_spend_anomaly UNION ALL BY NAME FROM check_reconciliation_flags
)
