-- The JSON value in the column number as an integer; null if it is of another kind.
CASE WHEN json_type(number) IN ('BIGINT', 'UBIGINT') THEN number::BIGINT END
