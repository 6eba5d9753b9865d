-- The outer row's quantity times unit_price, rounded half-even to cents.
SELECT CASE WHEN abs(quantity * unit_price) % 0.02 = 0.005 THEN trunc(quantity * unit_price, 2)
            ELSE round(quantity * unit_price, 2) END
