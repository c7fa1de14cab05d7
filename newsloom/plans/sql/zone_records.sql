SELECT 'archive' AS zone, * EXCLUDE (wrapped) FROM ${repair_archive}
UNION ALL
SELECT 'landing', * EXCLUDE (misfiled) FROM ${read_landing}
