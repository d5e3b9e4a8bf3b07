WITH entries AS (${summed_entries})
SELECT dim::INT AS dim, mean_value, coalesce(loading, 0) AS loading, variance_share
FROM range(50) dims(dim) LEFT JOIN (${axis_of_entries}) USING (dim)
