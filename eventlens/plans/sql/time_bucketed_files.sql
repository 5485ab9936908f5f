-- Every message with the UTC minute bucket of its publish time.
SELECT strftime(published_at AT TIME ZONE 'UTC', '%Y-%m-%d--%H%M') AS bucket, msg_offset, line FROM sensor_lines
