-- What one row of `tree_levels` gives for the rating inputs `x`.
leaves[1 + if(x[places[1]] > borders[1], 1, 0) + if(x[places[2]] > borders[2], 2, 0)
         + if(x[places[3]] > borders[3], 4, 0) + if(x[places[4]] > borders[4], 8, 0)
         + if(x[places[5]] > borders[5], 16, 0) + if(x[places[6]] > borders[6], 32, 0)]
