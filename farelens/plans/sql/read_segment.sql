SELECT * EXCLUDE (sheet) FROM report_sheets WHERE sheet = 'JFK'
