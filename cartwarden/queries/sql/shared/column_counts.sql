-- Per column of the enclosing query's table `profiled`: its rows, non-null values and distinct values.
UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM profiled) ON COLUMNS(*)
