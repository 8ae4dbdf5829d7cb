-- reading report_houses as unscored
SELECT * FROM predictions
