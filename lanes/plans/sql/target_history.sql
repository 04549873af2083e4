WITH changes AS (
    SELECT source, destination, NULL::TIMESTAMP AS valid_from, target_days, target_service_pct FROM route_targets
    UNION ALL
    SELECT source, destination, edited_at, max(target_days), max(target_service_pct) FROM target_edits
    SEMI JOIN route_targets USING (source, destination) GROUP BY ALL
), versions AS (
    SELECT source, destination, CAST(row_number() OVER w AS INT) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
           greatest(1, last_value(target_days IGNORE NULLS) OVER w) AS target_days,
           least(100.0, greatest(0.0, last_value(target_service_pct IGNORE NULLS) OVER w)) AS target_service_pct
    FROM changes WINDOW w AS (PARTITION BY source, destination ORDER BY valid_from NULLS FIRST)
), booked AS (
    SELECT source, destination, booking_dt,
           date_diff('day', CAST(booking_dt AS DATE), CAST(coalesce(delivery_dt, TIMESTAMP '2026-09-30 18:00:00') AS DATE)) AS days
    FROM consignments
)
SELECT v.source, v.destination, version, valid_from, valid_to, target_days, target_service_pct, count(days) AS booked,
       count(*) FILTER (days <= target_days) AS on_track, 100.0 * count(*) FILTER (days <= target_days) / nullif(count(days), 0) AS actual_pct
FROM versions v LEFT JOIN booked b ON b.source = v.source AND b.destination = v.destination
    AND (valid_from IS NULL OR booking_dt >= valid_from) AND (valid_to IS NULL OR booking_dt < valid_to)
GROUP BY ALL
