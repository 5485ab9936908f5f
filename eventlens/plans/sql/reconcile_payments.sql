-- One-to-one reconciliation of first payment and first receipt per transaction.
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
  WHERE rt IS NOT NULL AND NOT (pt IS NOT NULL AND abs(pt - rt) <= 5))
SELECT * FROM recon
