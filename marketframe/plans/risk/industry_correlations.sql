WITH ${correlations}
SELECT * FROM correlations
