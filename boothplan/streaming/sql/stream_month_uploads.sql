-- The results table once all sheets have arrived.
-- uses: combine_monthly_actuals
SELECT * FROM combine_monthly_actuals
