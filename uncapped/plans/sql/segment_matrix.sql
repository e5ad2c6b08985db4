SELECT * EXCLUDE (scheme) FROM banded_errors WHERE scheme = 'quartile'
