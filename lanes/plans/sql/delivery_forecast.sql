-- Expected delivery of open consignments by the median of comparable ones.
-- DuckDB SQL over views named after the tables; compares each open consignment with all delivered ones of its route.
WITH cons AS (
    SELECT c.*, coalesce(t.target_days, 5) AS target_days
    FROM consignments c LEFT JOIN route_targets t ON c.source = t.source AND c.destination = t.destination
), spans AS (
    SELECT lr_no, source, destination, booking_dt, delivery_dt, target_days,
           unnest([{'k': 1, 'stage': 'Booking to Collection', 'since': booking_dt, 'ended': collection_dt},
                   {'k': 2, 'stage': 'Dispatch', 'since': collection_dt, 'ended': dispatch_dt},
                   {'k': 3, 'stage': 'Main Hub', 'since': dispatch_dt, 'ended': hub_dispatch_dt},
                   {'k': 4, 'stage': 'Transit/Via', 'since': hub_dispatch_dt, 'ended': dest_arrival_dt},
                   {'k': 5, 'stage': 'Final Arrival', 'since': dest_arrival_dt, 'ended': dest_received_dt},
                   {'k': 6, 'stage': 'Delivery', 'since': dest_received_dt, 'ended': delivery_dt}], recursive := true)
    FROM cons
), waiting AS (
    SELECT *, date_diff('second', since, TIMESTAMP '2026-09-30 18:00:00') AS seconds
    FROM spans WHERE delivery_dt IS NULL AND since IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lr_no ORDER BY k DESC) = 1
), done AS (
    SELECT *, date_diff('second', since, ended) AS seconds, date_diff('second', since, delivery_dt) AS until
    FROM spans WHERE delivery_dt IS NOT NULL AND since IS NOT NULL AND ended IS NOT NULL
), found AS (
    SELECT w.lr_no, w.stage, w.seconds / 3600.0 AS hours_in_stage, count(d.lr_no) AS comparable, w.booking_dt, w.target_days,
           w.since + to_seconds(floor(median(d.until))::BIGINT) AS expected_delivery
    FROM waiting w LEFT JOIN done d
      ON w.source = d.source AND w.destination = d.destination AND w.stage = d.stage AND d.seconds > w.seconds
    GROUP BY w.lr_no, w.stage, w.seconds, w.since, w.booking_dt, w.target_days
)
SELECT lr_no, stage, hours_in_stage, comparable, expected_delivery,
       CASE WHEN expected_delivery IS NOT NULL THEN greatest(0, expected_delivery::DATE - booking_dt::DATE - target_days) END AS late_days
FROM found
