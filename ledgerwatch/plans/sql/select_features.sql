-- The model's input fields of each history row.
SELECT tx_id, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest FROM payment_history
