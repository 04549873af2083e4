-- Consignments per current status.
-- DuckDB SQL over views named after the tables; money and percentages rounded half to even.
SELECT status, count(*) AS consignments FROM consignments GROUP BY status
