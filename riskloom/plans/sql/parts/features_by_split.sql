-- The model features as `drift_values`, cut to twelve digits to drop floating-point noise.
-- uses: feature_values
SELECT feature AS name, IF(split = 'train', 'baseline', split) AS period, printf('%.11e', value)::DOUBLE AS value
FROM feature_values
