-- Daily counts of order outcomes and reconciliation statuses.
WITH p AS (SELECT tx_id, order_id, epoch_s FROM order_events
           WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''
           QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) = 1),
r AS (SELECT tx_id, pay_channel, epoch_s FROM receipts
      QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) = 1),
j AS (SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.epoch_s AS pt, r.epoch_s AS rt, r.pay_channel
      FROM p FULL JOIN r ON p.tx_id = r.tx_id),
recon AS (
  SELECT tx_id, 'matched' AS status, order_id, pt AS pay_time, rt AS receipt_time, pay_channel FROM j
  WHERE pt IS NOT NULL AND rt IS NOT NULL AND abs(pt - rt) <= 5
  UNION ALL
  SELECT tx_id, 'unmatched_pay', order_id, pt, NULL, NULL FROM j
  WHERE pt IS NOT NULL AND NOT (rt IS NOT NULL AND abs(pt - rt) <= 5)
  UNION ALL
  SELECT tx_id, 'unmatched_receipt', NULL, NULL, rt, pay_channel FROM j
  WHERE rt IS NOT NULL AND NOT (pt IS NOT NULL AND abs(pt - rt) <= 5)),
t AS (SELECT order_id, min(epoch_s) FILTER (WHERE event_type = 'create') AS c,
             min(epoch_s) FILTER (WHERE event_type = 'pay') AS p
      FROM order_events GROUP BY order_id),
o AS (SELECT coalesce(c, p) // 86400 AS d,
             CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'paid'
                  WHEN c IS NOT NULL AND p IS NOT NULL THEN 'paid_late'
                  WHEN c IS NOT NULL THEN 'timeout' ELSE 'pay_without_create' END AS kind
      FROM t WHERE c IS NOT NULL OR p IS NOT NULL),
k AS (SELECT d, kind FROM o UNION ALL SELECT coalesce(pay_time, receipt_time) // 86400, status FROM recon)
SELECT CAST(make_timestamp(d * 86400 * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE kind = 'paid') AS paid, count(*) FILTER (WHERE kind = 'paid_late') AS paid_late,
       count(*) FILTER (WHERE kind = 'timeout') AS timeout,
       count(*) FILTER (WHERE kind = 'pay_without_create') AS pay_without_create,
       count(*) FILTER (WHERE kind = 'matched') AS matched, count(*) FILTER (WHERE kind = 'unmatched_pay') AS unmatched_pay,
       count(*) FILTER (WHERE kind = 'unmatched_receipt') AS unmatched_receipt
FROM k GROUP BY d
