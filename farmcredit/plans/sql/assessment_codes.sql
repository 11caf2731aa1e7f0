-- The codes behind each application's explanation.
SELECT application_id, tier, score_band, reasons, recommendations
FROM assessed_applications
