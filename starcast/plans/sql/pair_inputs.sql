-- The rows of `profiled` with the outputs of the interaction network as `estimates`.
WITH RECURSIVE forward(depth, profile, x) AS (
    SELECT DISTINCT 0, profile, [coalesce(p, 0) FOR p IN profile] FROM profiled
    UNION ALL
    SELECT depth + 1, profile,
           list(greatest(shift + list_dot_product(slopes, x), lowest) ORDER BY unit)
    FROM forward JOIN (
        SELECT layer_no, if(activation = 'relu', 0, '-inf'::DOUBLE) AS lowest,
               generate_subscripts(bias, 1) AS unit, unnest(bias) AS shift,
               unnest(weights) AS slopes
        FROM interaction_net
    ) ON layer_no = depth + 1
    GROUP BY depth, profile
)
SELECT profiled.*, x AS estimates
FROM profiled JOIN forward ON forward.profile IS NOT DISTINCT FROM profiled.profile
WHERE depth = (SELECT count(*) FROM interaction_net)
