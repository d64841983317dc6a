WITH $readings, $declared_intervals, $grid
SELECT * FROM gridded
