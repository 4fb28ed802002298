SELECT * REPLACE (trim(severity, e' \t\n\r\f' || chr(11)) AS severity) FROM draft_check_settings
