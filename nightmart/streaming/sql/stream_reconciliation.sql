-- uses: unshifted_reconciliation
FROM unshifted_reconciliation
