-- Each order with its user's last entry of the seven days before it.
SELECT h.id AS order_id, h.user_id, h.total_amount, e.seq AS entry_seq, e.channel,
       e.page_id AS landing_page, h.create_ts - e.ts AS lag_ms
FROM newest_headers h LEFT JOIN (SELECT * FROM page_rows WHERE is_entry) e
  ON e.user_id = h.user_id AND e.ts BETWEEN h.create_ts - 604800000 AND h.create_ts
QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY e.ts DESC, e.seq DESC) = 1
