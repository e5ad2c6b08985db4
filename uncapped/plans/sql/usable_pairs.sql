-- The scored pairs with two numbers, and their error.
SELECT *, y_pred - y_true AS e FROM scored_pairs WHERE NOT isnan(y_true) AND NOT isnan(y_pred)
