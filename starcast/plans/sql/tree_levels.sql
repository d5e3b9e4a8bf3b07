-- The rating trees, with the place of each level's input among the 85 rating inputs.
SELECT *, [list_position(${input_names}, name) FOR name IN features] AS places FROM rating_trees
