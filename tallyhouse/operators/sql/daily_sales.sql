SELECT * FROM daily_mart
