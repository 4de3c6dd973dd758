WITH ranges AS (
    SELECT step, min(units) AS low, nullif(max(units) - min(units), 0) AS spread
    FROM (UNPIVOT (FROM past_years) ON COLUMNS('^p[0-9]') INTO NAME step VALUE units)
    GROUP BY step
), scaled AS (
    SELECT id, step, (units - coalesce(low, 0)) / coalesce(spread, 1) AS s
    FROM (UNPIVOT (FROM request_years) ON COLUMNS('^p[0-9]') INTO NAME step VALUE units)
    LEFT JOIN ranges USING (step)
)
SELECT id,
       max(s) FILTER (step = 'p01') AS s01,
       max(s) FILTER (step = 'p02') AS s02,
       max(s) FILTER (step = 'p03') AS s03,
       max(s) FILTER (step = 'p04') AS s04,
       max(s) FILTER (step = 'p05') AS s05,
       max(s) FILTER (step = 'p06') AS s06,
       max(s) FILTER (step = 'p07') AS s07,
       max(s) FILTER (step = 'p08') AS s08,
       max(s) FILTER (step = 'p09') AS s09,
       max(s) FILTER (step = 'p10') AS s10
FROM scaled
GROUP BY id
