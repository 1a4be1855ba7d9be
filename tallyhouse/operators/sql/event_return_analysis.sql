SELECT * FROM event_mart
