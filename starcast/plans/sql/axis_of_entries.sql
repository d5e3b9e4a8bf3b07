-- The first principal axis of `entries`. Squaring the covariance matrix over and over leaves a
-- multiple of the axis in each of its rows.
WITH RECURSIVE covariance AS (
    SELECT a.dim AS i, b.dim AS j, covar_pop(a.entry, b.entry) AS c
    FROM entries a JOIN entries b USING (business_id) GROUP BY ALL
), powers(step, i, cells) AS (
    SELECT 0, i, list(c ORDER BY j) FROM covariance GROUP BY i
    UNION ALL (
        WITH scaled AS (SELECT *, nullif(sum(cells[i + 1]) OVER (), 0) AS trace FROM powers)
        SELECT a.step + 1, a.i,
               list(coalesce(list_dot_product(a.cells, b.cells) / a.trace ^ 2, 0) ORDER BY b.i)
        FROM scaled a, scaled b WHERE a.step < 24 GROUP BY ALL
    )
), axis AS (
    SELECT [coalesce(x / nullif(sqrt(list_dot_product(cells, cells)), 0), 0) FOR x IN cells] AS u
    FROM powers ORDER BY step DESC, cells[i + 1] DESC, i LIMIT 1
), share AS (
    SELECT sum(u[i + 1] * c * u[j + 1]) / nullif(sum(c) FILTER (i = j), 0) AS variance_share
    FROM covariance, axis
)
SELECT dim::INT AS dim, avg(entry) AS mean_value, any_value(u[dim + 1]) AS loading,
       any_value(variance_share) AS variance_share
FROM entries, axis, share GROUP BY dim
