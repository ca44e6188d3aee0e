WITH ${loaded}
SELECT * FROM loaded
