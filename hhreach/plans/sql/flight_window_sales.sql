-- Credited sales inside and outside any flight of the campaign name.
WITH flagged AS (
  SELECT c.*, EXISTS (SELECT 1 FROM campaign_hierarchy_distinct h
                      WHERE h.campaign_name = c.campaign_name
                        AND h.start_date <= c.transaction_date
                        AND c.transaction_date <= h.end_date) AS in_flight
  FROM {{_credits}} c
)
SELECT campaign_id,
       CAST(SUM(attributed_amount) FILTER (WHERE in_flight) AS DECIMAL(28, 2)) AS in_flight_sales,
       CAST(SUM(attributed_amount) FILTER (WHERE NOT in_flight) AS DECIMAL(28, 2))
         AS out_of_flight_sales,
       COUNT(DISTINCT luid) FILTER (WHERE in_flight) AS in_flight_hhs
FROM flagged GROUP BY campaign_id
