-- uses: platform_days as counts
-- uses: discrepancies
-- The reconciliation mart in observed days.
SELECT * FROM discrepancies
