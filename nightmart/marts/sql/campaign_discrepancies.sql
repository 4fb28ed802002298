-- uses: campaign_counts as counts
-- uses: discrepancies
SELECT * FROM discrepancies
