SELECT * FROM series_years WHERE year < 2015
