-- Booked, delivered, open and overdue consignments per main hub and calendar day.
-- DuckDB SQL over views named after the tables; compares every consignment with every day.
WITH days AS (
    SELECT main_hub, unnest(generate_series((SELECT min(booking_dt)::DATE FROM consignments), DATE '2026-09-30', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT main_hub FROM consignments)
), cons AS (
    SELECT c.main_hub, c.weight_kg, c.booking_dt::DATE AS booked, c.delivery_dt::DATE AS delivered, coalesce(t.target_days, 5) AS target
    FROM consignments c LEFT JOIN route_targets t ON c.source = t.source AND c.destination = t.destination
)
SELECT d.main_hub, d.day, count(*) FILTER (WHERE booked = day) AS booked, count(*) FILTER (WHERE delivered = day) AS delivered,
       count(*) FILTER (WHERE booked <= day AND coalesce(delivered > day, true)) AS open_end,
       count(*) FILTER (WHERE booked <= day AND coalesce(delivered > day, true) AND day - booked > target) AS overdue_end,
       coalesce(sum(weight_kg / 1000) FILTER (WHERE booked <= day AND coalesce(delivered > day, true)), 0) AS open_weight_t
FROM days d JOIN cons c ON c.main_hub = d.main_hub
GROUP BY d.main_hub, d.day
