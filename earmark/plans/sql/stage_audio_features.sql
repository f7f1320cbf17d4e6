SELECT * FROM staged_features
