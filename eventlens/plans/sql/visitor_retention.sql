-- New visitors of each day and how many of them have a view so many days later.
WITH v AS (SELECT DISTINCT user_id, (to_timestamp(epoch_s) AT TIME ZONE 'UTC')::DATE AS day
           FROM user_behavior WHERE behavior = 'pv' AND user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM v GROUP BY user_id),
n AS (SELECT first_day, count(*) AS new_visitors FROM f GROUP BY first_day)
SELECT first_day, (day - first_day)::INTEGER AS days_later, any_value(new_visitors) AS new_visitors, count(*) AS returned
FROM v JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY first_day, days_later
