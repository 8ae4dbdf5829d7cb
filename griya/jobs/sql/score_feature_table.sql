-- reading build_feature_table as unscored
SELECT * FROM predictions
