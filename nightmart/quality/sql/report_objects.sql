-- Each run with its report as `object` if that is a well-formed JSON object.
SELECT *, CASE WHEN json_valid(report) THEN if(json_type(report) = 'OBJECT', report, NULL) END
    AS object
FROM run_reports
