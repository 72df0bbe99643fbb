-- History rows labelled normal.
SELECT * FROM payment_history WHERE isFraud = 0
