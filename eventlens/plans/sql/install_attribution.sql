-- Installs per day, channel of the user's last click before them, and own channel.
WITH clicks AS (SELECT user_id, epoch_ms, min(channel) AS channel FROM app_marketing
                WHERE behavior = 'CLICK' AND channel IS NOT NULL GROUP BY user_id, epoch_ms)
SELECT (epoch_ms(i.epoch_ms))::DATE AS day, c.channel AS click_channel, i.channel AS install_channel, count(*) AS installs
FROM (SELECT * FROM app_marketing WHERE behavior = 'INSTALL') i
ASOF LEFT JOIN clicks c ON i.user_id = c.user_id AND i.epoch_ms >= c.epoch_ms
GROUP BY ALL
