-- uses: kpi_summary
SELECT client_id, window_start, window_end FROM kpi_summary
