SELECT place, label AS keyword, n FROM ${daily_report} WHERE section = 'keyword' AND file_day = DATE '2025-05-26'
