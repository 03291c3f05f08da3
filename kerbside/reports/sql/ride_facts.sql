SELECT * FROM rides
