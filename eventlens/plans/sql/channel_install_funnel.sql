-- Per channel and UTC day: clicks, downloads, installs, uninstalls and installs per click.
SELECT channel, CAST(make_timestamp((epoch_ms // 86400000) * 86400000 * 1000) AS DATE) AS day,
       count(*) FILTER (WHERE behavior = 'CLICK') AS clicks, count(*) FILTER (WHERE behavior = 'DOWNLOAD') AS downloads,
       count(*) FILTER (WHERE behavior = 'INSTALL') AS installs, count(*) FILTER (WHERE behavior = 'UNINSTALL') AS uninstalls,
       CASE WHEN count(*) FILTER (WHERE behavior = 'CLICK') > 0
            THEN count(*) FILTER (WHERE behavior = 'INSTALL') / count(*) FILTER (WHERE behavior = 'CLICK') END AS install_rate
FROM app_marketing WHERE channel IS NOT NULL GROUP BY ALL
