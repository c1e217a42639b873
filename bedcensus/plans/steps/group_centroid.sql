SELECT state, city, avg(lat) AS lat, avg(long) AS long FROM hospitals GROUP BY ALL
