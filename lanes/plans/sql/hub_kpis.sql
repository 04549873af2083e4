-- One-row hub KPI strip.
-- DuckDB SQL over views named after the tables; money and percentages rounded half to even.
WITH m AS (
    SELECT *,
        CASE WHEN dispatch_dt IS NULL THEN 'Pending at Source'
             WHEN hub_receipt_dt IS NULL THEN 'Dispatched - Not Received at Hub'
             WHEN hub_dispatch_dt IS NULL THEN 'At Main Hub - Pending Dispatch'
             ELSE 'Dispatched from Hub' END AS hub_stage
    FROM consignments
), h AS (
    SELECT *,
        round_even(date_diff('second', booking_dt, hub_receipt_dt) / 3600.0 * 10, 0) / 10 AS b2r,
        round_even(date_diff('second', hub_receipt_dt, hub_dispatch_dt) / 3600.0 * 10, 0) / 10 AS r2d,
        round_even(date_diff('second', CASE hub_stage WHEN 'Pending at Source' THEN booking_dt
                                                      WHEN 'Dispatched - Not Received at Hub' THEN dispatch_dt
                                                      WHEN 'At Main Hub - Pending Dispatch' THEN hub_receipt_dt END,
                             TIMESTAMP '2026-09-30 18:00:00') / 3600.0 * 10, 0) / 10 AS age
    FROM m
), f AS (
    SELECT *,
        CASE WHEN hub_receipt_dt IS NOT NULL THEN b2r > 24
             ELSE date_diff('second', booking_dt, TIMESTAMP '2026-09-30 18:00:00') / 3600.0 > 24 END AS late_receipt,
        CASE WHEN hub_dispatch_dt IS NOT NULL THEN r2d > 12
             WHEN hub_stage = 'At Main Hub - Pending Dispatch' THEN age > 12 ELSE false END AS late_dispatch
    FROM h
)
SELECT count(*) AS total,
       count(*) FILTER (WHERE hub_stage = 'Pending at Source') AS pending_at_source,
       count(*) FILTER (WHERE hub_stage = 'Dispatched - Not Received at Hub') AS not_received_at_hub,
       count(*) FILTER (WHERE hub_stage = 'At Main Hub - Pending Dispatch') AS at_hub_pending_dispatch,
       count(*) FILTER (WHERE hub_stage = 'Dispatched from Hub') AS dispatched,
       round_even((100.0 * count(*) FILTER (WHERE coalesce(late_receipt, false) OR coalesce(late_dispatch, false)) / count(*)) * 100, 0) / 100 AS hub_delayed_pct
FROM f HAVING count(*) > 0
