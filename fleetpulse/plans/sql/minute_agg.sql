SELECT * FROM minute_agg
