-- use replay_grids as run_grids
SELECT * FROM run_forecasts
