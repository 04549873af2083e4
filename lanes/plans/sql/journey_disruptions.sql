WITH journeys AS (
    SELECT lr_no, s.region AS source_region, d.region AS destination_region, booking_dt AS booked,
           coalesce(delivery_dt, TIMESTAMP '2026-09-30 18:00:00') AS ended
    FROM consignments c LEFT JOIN network_cities s ON s.city = c.source LEFT JOIN network_cities d ON d.city = c.destination
)
SELECT lr_no, region, kind, start_date, end_date,
       CASE WHEN source_region = destination_region THEN 'Both' WHEN region = source_region THEN 'Source' ELSE 'Destination' END AS place,
       date_diff('second', greatest(booked, start_date::TIMESTAMP), least(ended, (end_date + 1)::TIMESTAMP)) / 3600.0 AS overlap_hours
FROM journeys JOIN disruption_windows w ON region IN (source_region, destination_region)
    AND booked <= ended AND start_date <= end_date AND booked < (end_date + 1)::TIMESTAMP AND ended >= start_date::TIMESTAMP
