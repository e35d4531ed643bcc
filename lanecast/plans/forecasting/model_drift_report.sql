SELECT
    later.road_id, later.granularity, later.model_version, earlier.model_version AS previous_version,
    list_max([
        abs(move)
        FOR move IN [
            later.coef.ar - earlier.coef.ar, later.coef.ma - earlier.coef.ma,
            later.coef.seasonal_ar - earlier.coef.seasonal_ar, later.coef.seasonal_ma - earlier.coef.seasonal_ma
        ]
        IF isfinite(move)
    ]) AS largest_move,
    later.samples - earlier.samples AS samples_change, later.missing_rate - earlier.missing_rate AS missing_rate_change
FROM (SELECT DISTINCT * FROM saved_models) AS later
ASOF JOIN saved_models AS earlier
    ON later.road_id = earlier.road_id AND later.granularity = earlier.granularity
    AND later.model_version > earlier.model_version
