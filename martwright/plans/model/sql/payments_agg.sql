SELECT * FROM payment_totals
