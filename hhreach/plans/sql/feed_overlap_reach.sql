-- Listed-campaign households by which feeds reached them (any category).
WITH display AS (
  SELECT DISTINCT luid, campaign_id FROM impressions_display
  WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30' AND luid <> 'N/A'
    AND campaign_id IN ('0TWUigO', '1YfPxYW', 'yjN8w85')
), dsp AS (
  SELECT DISTINCT luid, campaign_id FROM impressions_dsp
  WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30' AND luid <> 'N/A'
    AND campaign_id IN ('0TWUigO', '1YfPxYW', 'yjN8w85')
), seen AS (
  SELECT COALESCE(d.campaign_id, s.campaign_id) AS campaign_id,
         d.luid IS NOT NULL AS in_display, s.luid IS NOT NULL AS in_dsp
  FROM display d FULL OUTER JOIN dsp s ON d.luid = s.luid AND d.campaign_id = s.campaign_id
)
SELECT campaign_id,
       COUNT(*) FILTER (WHERE in_display AND NOT in_dsp) AS display_only,
       COUNT(*) FILTER (WHERE in_dsp AND NOT in_display) AS dsp_only,
       COUNT(*) FILTER (WHERE in_display AND in_dsp) AS "both",
       COUNT(*) AS total
FROM seen GROUP BY campaign_id
