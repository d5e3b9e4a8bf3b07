WITH pairs AS (${labelled_ratings})
SELECT *, prediction - true_star AS miss FROM (${scored_pairs})
