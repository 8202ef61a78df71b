-- An aggregate: the mean rating, rounded half away from zero to two decimals in whole-number arithmetic.
sign(sum(star_rating)) * ((200 * abs(sum(star_rating)) + count(star_rating)) // (2 * count(star_rating))) / 100
