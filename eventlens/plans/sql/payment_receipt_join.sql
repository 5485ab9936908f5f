-- Every payment/receipt pair of a transaction within 5 s either side.
SELECT o.tx_id, o.order_id, o.seq AS pay_seq, o.epoch_s AS pay_time, r.seq AS receipt_seq,
       r.epoch_s AS receipt_time, r.pay_channel
FROM order_events o JOIN receipts r ON o.tx_id = r.tx_id
 AND r.epoch_s BETWEEN o.epoch_s - 5 AND o.epoch_s + 5
WHERE o.event_type = 'pay' AND o.tx_id IS NOT NULL AND o.tx_id <> ''
