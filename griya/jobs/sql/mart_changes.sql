SELECT 'added' AS change, * FROM (FROM stream_refresh_mart EXCEPT FROM build_bi_mart)
UNION ALL
SELECT 'removed', * FROM (FROM build_bi_mart EXCEPT FROM stream_refresh_mart)
