-- What the load does with each row in `delivered` for each table, starting from the rows in `stored`.
WITH offered AS MATERIALIZED $offered_rows
FROM $outcomes_of_offers
