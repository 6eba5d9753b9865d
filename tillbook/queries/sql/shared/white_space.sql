-- The Unicode white space characters, as one text.
SELECT string_agg(chr(code::INT), '')
FROM unnest(range(9, 14) || [32, 133, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288]) AS t(code)
