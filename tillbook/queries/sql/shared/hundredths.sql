-- The outer row's dividend over its divisor to two places, halves away from zero.
SELECT sign(dividend) * sign(divisor)
       * ((20000 * abs(dividend) + 100 * abs(divisor))::HUGEINT // nullif(200 * abs(divisor), 0)::HUGEINT) / 100
