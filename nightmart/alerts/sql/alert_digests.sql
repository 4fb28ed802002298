-- uses: run_statuses
-- uses: alert_items
WITH shown AS (
    SELECT run_id, position, coalesce(check_name, 'None') AS name, severity,
        list_transform([value, threshold], lambda cell: replace(
            replace(replace(coalesce(cell, 'None'), chr(13) || chr(10), '<br>'), chr(10), '<br>'),
            '|', '\|')) AS cells
    FROM alert_items
)
SELECT run_id, client_id, 'Pipeline alert — ' || client_id AS title,
    'Pipeline alert for ' || client_id || ': status=' || status || '. Checks: '
        || array_to_string(list(name || ' (' || severity || ')' ORDER BY position)[:5], ', ')
        AS summary,
    concat_ws(chr(10), '| Check | Severity | Value | Threshold |', '| --- | --- | --- | --- |',
        string_agg(printf('| `%s` | `%s` | `%s` | `%s` |', name, severity, cells[1], cells[2]),
            chr(10) ORDER BY position)) AS item_table
FROM run_statuses JOIN shown USING (run_id) GROUP BY run_id, client_id, status
