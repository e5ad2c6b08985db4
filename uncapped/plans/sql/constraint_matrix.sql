SELECT * EXCLUDE (scheme, model_name) FROM banded_errors WHERE scheme = 'level'
